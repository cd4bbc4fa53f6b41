"""Register sinks and reports on a small made-up register."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tieout import schemas
from tieout.plans import jobs, register, signoff
from tieout.plans.lifecycle import apply_waivers
from tieout.sources import store
from tieout.sources.tables import Tables

from .builders import taxonomy
from .conftest import data_dir

T = dt.datetime
REG = [
    (1, "MISMATCH_QTY", "TRADE", "s1", "t1", T(2026, 2, 1, 23, 59), "OPEN", None),
    (2, "MISMATCH_QTY", "TRADE", "s2", "t2", T(2026, 2, 1, 23, 59), "CLOSED", None),
    (3, "MISMATCH_PRICE", "TRADE", "s3", "t3", T(2026, 2, 1, 23, 59), "OPEN", None),
    (4, "MISMATCH_DATES", "TRADE", "s4", "t4", T(2026, 2, 1, 23, 59), "OPEN", None),
    (5, "MISSING_IN_TARGET", "TRADE", "s5", None, T(2026, 1, 30, 9, 0), "INVESTIGATION", None),
    (6, "NO_LEGACY_ID", "TRADE", None, "t6", T(2026, 2, 2, 0, 1), "OPEN", None),
]
AS_OF = dt.date(2026, 2, 2)


def _reg(spark):
    return spark.createDataFrame(REG, schemas.RECON_BREAKS)


def test_exception_status_and_waivers(spark):
    st = signoff.exception_status(_reg(spark), taxonomy(spark)).first()
    assert tuple(st) == (1, 2, 1, 0)
    w = spark.createDataFrame([(1, 1, "approver", "EV-1", None, "ok"), (2, 3, " ", "EV-2", None, "no approver"),
                               (3, 2, "a", "EV-3", None, "closed already")], schemas.BREAK_WAIVERS)
    got = {r.break_id: r.status for r in apply_waivers(_reg(spark), w).collect()}
    assert got[1] == "WAIVED" and got[3] == "OPEN" and got[2] == "CLOSED"


def test_replace_and_append_register(spark):
    root = tempfile.mkdtemp(prefix="tieout-reg-")
    path = f"{root}/recon_breaks"
    breaks = spark.createDataFrame([("MISMATCH_QTY", "T3", "A300", "d")], schemas.BREAKS)
    run = T(2026, 2, 2, 18, 0)
    reg = register.replace_register(spark, breaks, path, run, f"{root}/w1").collect()
    assert [(r.break_id, r.status, r.object_type, r.detected_at) for r in reg] == [(1, "OPEN", "TRADE", run)]
    empty = spark.createDataFrame([], schemas.BREAKS)
    assert register.replace_register(spark, empty, path, run, f"{root}/w2").count() == 0
    store.publish(spark, _reg(spark), path)
    new = register.append_register(spark, breaks, path, run, f"{root}/w3").collect()
    assert [r.break_id for r in new] == [7]
    assert register.read_register(spark, path).count() == 7


def test_dense_ids_across_partitions(spark):
    root = tempfile.mkdtemp(prefix="tieout-ids-")
    df = spark.range(0, 5000, numPartitions=7).select(
        F.lit("MISMATCH_QTY").alias("break_code"), F.col("id").cast("string").alias("source_trade_id"),
        F.lit(None).cast("string").alias("target_trade_id"), F.lit("x").alias("details"))
    df.write.parquet(f"{root}/staged")
    ids = sorted(r.break_id for r in register.assign_ids(spark.read.parquet(f"{root}/staged"), 10).collect())
    assert ids == list(range(11, 5011))


def test_ids_do_not_depend_on_file_splits(spark):
    root = tempfile.mkdtemp(prefix="tieout-split-")
    spark.range(0, 40_000, numPartitions=3).select(F.sha2(F.col("id").cast("string"), 256).alias("source_trade_id")) \
        .write.option("parquet.block.size", 65536).parquet(f"{root}/staged")
    found = []
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for size in ("128m", "100k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        found.append({r.source_trade_id: r.break_id
                      for r in register.assign_ids(spark.read.parquet(f"{root}/staged"), 0).collect()})
    spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert found[0] == found[1] and sorted(found[0].values()) == list(range(1, 40_001))


def test_merge_keeps_rows_appended_after_an_earlier_merge(spark):
    """Merge, append and merge again with one run time, on the real tables."""
    data, folder = data_dir("sf0.001"), tempfile.mkdtemp(prefix="tieout-remerge-")
    path = f"{folder}/recon_breaks.parquet"
    store.publish(spark, Tables(spark, data).recon_breaks, path)
    first = jobs.register_merge(spark, data, folder).count()
    extra = spark.createDataFrame([("MISMATCH_SIDE", "made-up-1", "made-up-2", "x")], schemas.BREAKS)
    register.append_register(spark, extra, path, T(2026, 2, 17), f"{folder}/work")
    merged = jobs.register_merge(spark, data, folder)
    assert merged.count() == first + 1
    assert merged.select("break_id").distinct().count() == first + 1


def test_retest_and_merge(spark):
    reg = _reg(spark)
    fresh = spark.createDataFrame([("MISMATCH_QTY", "s2", "t2", "again"), ("MISMATCH_SIDE", "s9", "t9", "new")],
                                  schemas.BREAKS)
    run = T(2026, 2, 16)
    joined = register.merge_register(reg, fresh, run, 6)
    root = tempfile.mkdtemp(prefix="tieout-merge-")
    joined.write.parquet(f"{root}/j")
    merged = {(r.break_code, r.source_trade_id): r for r in
              register.finish_merge(spark.read.parquet(f"{root}/j"), run, 6, root).collect()}
    assert len(merged) == 7
    assert merged[("MISMATCH_QTY", "s2")].status == "OPEN" and merged[("MISMATCH_QTY", "s2")].break_id == 2
    assert merged[("MISMATCH_SIDE", "s9")].break_id == 7 and merged[("MISMATCH_SIDE", "s9")].detected_at == run
    before = reg.where("break_id <= 3")
    after = spark.createDataFrame([REG[0], REG[5]], schemas.RECON_BREAKS)
    out = {(r.break_code, r.source_trade_id): r.outcome for r in register.retest_diff(before, after).collect()}
    assert out[("MISMATCH_QTY", "s1")] == "PERSISTING" and out[("NO_LEGACY_ID", None)] == "NEW"
    assert out[("MISMATCH_PRICE", "s3")] == "RESOLVED"


def test_failed_write_leaves_the_register_as_it_was(spark):
    path = tempfile.mkdtemp(prefix="tieout-fail-") + "/recon_breaks"
    failing = _reg(spark).withColumn("details", F.raise_error(F.lit("made-up failure")).cast("string"))
    with pytest.raises(Exception, match="made-up failure"):
        store.publish(spark, failing, path)
    with pytest.raises(RuntimeError, match="no complete write"):
        register.read_register(spark, path)
    store.publish(spark, _reg(spark), path)
    for append in (False, True):
        with pytest.raises(Exception, match="made-up failure"):
            store.publish(spark, failing, path, append)
        assert register.read_register(spark, path).count() == len(REG)

"""The learned fallback matcher, measured on legacy-id pairs of source trades it has not seen."""

from pyspark.sql import functions as F

from tieout.plans import learned
from tieout.plans import reconcile as R
from tieout.sources.tables import Tables

from .conftest import data_dir


def test_held_out_accuracy(spark):
    t = Tables(spark, data_dir("sf0.01"))
    norm = R.looked_up_sources(t.source_trades, t.account_map, t.security_map)
    tw = R.targets_in_window(t.target_trades)
    labelled = learned.training_pairs(norm, tw)
    held_out = F.crc32("s_source_trade_id") % 4 == 0
    train, test = labelled.where(~held_out), labelled.where(held_out)
    model = learned.train_matcher(train)
    scored = model.transform(test).withColumn("p", learned.vector_to_array(F.col("probability"))[1])
    right = {r.label: (r.share, r.n) for r in scored.groupBy("label").agg(
        F.avg(((F.col("p") >= 0.5).cast("double") == F.col("label")).cast("double")).alias("share"),
        F.count(F.lit(1)).alias("n")).collect()}
    assert min(n for _, n in right.values()) > 100
    assert (right[0.0][0] + right[1.0][0]) / 2 >= 0.9


def test_scores_only_blocked_unmatched_pairs(spark):
    root = data_dir("odd")
    t = Tables(spark, root)
    norm = R.looked_up_sources(t.source_trades, t.account_map, t.security_map)
    sw, tw = R.sources_in_window(t.source_trades), R.targets_in_window(t.target_trades)
    out = learned.learned_fallback_matcher(norm, sw, tw)
    rows = out.collect()
    assert all(0.0 <= r.match_score <= 1.0 for r in rows)
    keyed = {r.legacy_trade_id for r in tw.select("legacy_trade_id").collect()}
    assert not any(r.source_trade_id in keyed for r in rows)


def test_candidates_equal_brute_force_band(spark):
    from decimal import Decimal

    from .builders import maps, source_df, target_df

    src = source_df(spark, [
        dict(source_trade_id="S1", quantity="100"),
        dict(source_trade_id="S1", quantity="100"),          # repeated source row
        dict(source_trade_id="S2", quantity="0"),
        dict(source_trade_id="S3", quantity="-50"),
        dict(source_trade_id="S4", quantity="100", side="SELL"),
        dict(source_trade_id="S5", quantity="100"),          # matched by legacy id below
    ])
    tgt = target_df(spark, [
        dict(target_trade_id="T1", legacy_trade_id=None, quantity="105"),   # exactly at the band edge
        dict(target_trade_id="T1", legacy_trade_id=None, quantity="105"),   # copy of T1
        dict(target_trade_id="T2", legacy_trade_id="", quantity="106"),     # just outside
        dict(target_trade_id="T3", legacy_trade_id="ORPHAN", quantity="96"),
        dict(target_trade_id="T4", legacy_trade_id=None, quantity="0"),
        dict(target_trade_id="T5", legacy_trade_id=None, quantity="-51"),
        dict(target_trade_id="T6", legacy_trade_id=None, quantity="51"),
        dict(target_trade_id="T7", legacy_trade_id="S5", quantity="100"),
    ])
    am, sm = maps(spark)
    norm = R.looked_up_sources(src, am, sm)
    sw, tw = R.sources_in_window(src), R.targets_in_window(tgt)
    got = sorted((r.s_source_trade_id, r.t_target_trade_id)
                 for r in learned.candidate_pairs(norm, sw, tw, {"quantity": 0.05}).collect())

    band = Decimal("0.05")
    keyed = {r.legacy_trade_id for r in tw.collect()}
    src_ids = {r.source_trade_id for r in sw.collect()}
    srcs = {(r.source_trade_id, r.side, r.quantity) for r in norm.collect() if r.source_trade_id not in keyed}
    tgts = {(r.target_trade_id, r.side, r.quantity) for r in tw.collect() if r.legacy_trade_id not in src_ids}
    want = sorted(
        (s, t) for s, ss, sq in srcs for t, ts, tq in tgts
        if ss == ts and (sq > 0) == (tq > 0) and (sq < 0) == (tq < 0)
        and abs(sq - tq) <= band * max(abs(sq), Decimal("1e-9"))
    )
    assert got == want
    assert ("S1", "T1") in got and ("S1", "T2") not in got and ("S2", "T4") in got and ("S3", "T5") in got

    # Any one measure is enough: all prices here are equal, and a pair comes once.
    every = [(r.s_source_trade_id, r.t_target_trade_id) for r in learned.candidate_pairs(norm, sw, tw).collect()]
    assert sorted(every) == sorted((s, t) for s, ss, _ in srcs for t, ts, _ in tgts if ss == ts)


def test_values_within_the_band_are_in_neighbouring_buckets(spark):
    rows = spark.range(1, 2000).select(F.col("id").cast("double").alias("s"), (F.col("id") * 0.951).alias("t"))
    apart = F.abs(learned.log_bucket(F.col("s"), 0.05) - learned.log_bucket(F.col("t"), 0.05))
    assert rows.agg(F.max(apart)).first()[0] == 1


def test_training_reads_written_examples_that_do_not_depend_on_blocks(spark, monkeypatch):
    from .builders import maps, source_df, target_df

    trades = [(i, str(10 + i // 2), "BUY" if i < 7 else "SELL") for i in range(12)]
    s = source_df(spark, [dict(source_trade_id=f"S{i}", quantity=q, side=side) for i, q, side in trades])
    t = target_df(spark, [dict(target_trade_id=f"T{i:02}", legacy_trade_id=f"S{i}", quantity=q, side=side) for i, q, side in trades])
    norm, tw = R.looked_up_sources(s, *maps(spark)), R.targets_in_window(t)
    found = []
    for size in (1, 3, 1 << 16):
        monkeypatch.setattr(learned, "NEXT_BLOCK", size)
        found.append(sorted((r.s_source_trade_id, r.t_target_trade_id, r.label) for r in learned.training_pairs(norm, tw).collect()))
    matched = [(f"S{i}", f"T{i:02}", 1.0) for i in range(12)]
    following = [(f"S{i}", f"T{i + 1:02}", 0.0) for i in range(11) if i != 6]
    assert found == [sorted(matched + following)] * 3

    seen, train = [], learned.train_matcher
    monkeypatch.setattr(learned, "train_matcher", lambda rows: seen.append(rows) or train(rows))
    learned.learned_fallback_matcher(norm, R.sources_in_window(s), tw)
    assert seen[0].columns == ["label", *learned.FEATURES] and seen[0].inputFiles()

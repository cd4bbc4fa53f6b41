"""Parallel running by break intervals equals one full reconciliation per run date."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tieout.config import COMPACT, STANDARD
from tieout.plans import parallel, reconcile

from .builders import maps, source_df, target_df
from .conftest import data_dir, multiset

D = dt.date
RUNS = [D(2026, 2, 2), D(2026, 2, 3), D(2026, 2, 4), D(2026, 2, 5)]


def per_run_counts(src, tgt, acct, sec, cfg):
    """Brute force: filter by extract date and run the whole reconciliation for each run date."""
    out = []
    for d in RUNS:
        b = reconcile.reconcile(src.where(F.col("extract_date") <= d), tgt.where(F.col("extract_date") <= d),
                                acct, sec, cfg, details=False)
        out += [(d, r["break_code"], r["n"]) for r in b.groupBy("break_code").agg(F.count("*").alias("n")).collect()]
    return out


def odd_inputs(spark):
    # made-up trades delivered on different days
    src = source_df(spark, [
        dict(source_trade_id="S1", extract_date=D(2026, 2, 2)),                     # target arrives later
        dict(source_trade_id="S2", extract_date=D(2026, 2, 3), account_id="NOPE"),  # unmapped, never in target
        dict(source_trade_id="S3", extract_date=D(2026, 2, 2)),                     # second target arrives later
        dict(source_trade_id="S4", extract_date=D(2026, 2, 4)),                     # target was there first
        dict(source_trade_id="S5", extract_date=None),                              # never delivered
        dict(source_trade_id="S6", extract_date=D(2026, 3, 1)),                     # after every run
        dict(source_trade_id="S1", extract_date=D(2026, 2, 5), side="SELL"),        # replay of S1, later
        dict(source_trade_id="S7", extract_date=D(2026, 2, 2), trade_date=D(2025, 12, 31)),  # outside window
    ])
    tgt = target_df(spark, [
        dict(target_trade_id="T1", legacy_trade_id="S1", extract_date=D(2026, 2, 4), quantity="11"),
        dict(target_trade_id="T3a", legacy_trade_id="S3", extract_date=D(2026, 2, 2)),
        dict(target_trade_id="T3b", legacy_trade_id="S3", extract_date=D(2026, 2, 5), price="51"),
        dict(target_trade_id="T4", legacy_trade_id="S4", extract_date=D(2026, 2, 1)),
        dict(target_trade_id="T8", legacy_trade_id="", extract_date=D(2026, 2, 3)),
        dict(target_trade_id="T9", legacy_trade_id=None, extract_date=None),
        dict(target_trade_id="T10", legacy_trade_id="ORPHAN", extract_date=D(2026, 2, 3)),
        dict(target_trade_id="T11", legacy_trade_id="ORPHAN", extract_date=D(2026, 2, 3)),
        dict(target_trade_id="T12", legacy_trade_id="S5", extract_date=None),
    ])
    return src, tgt


@pytest.mark.parametrize("cfg", [STANDARD, COMPACT], ids=["standard", "compact"])
def test_intervals_equal_one_run_per_date(spark, cfg):
    src, tgt = odd_inputs(spark)
    acct, sec = maps(spark)
    got = parallel.parallel_run(src, tgt, acct, sec, RUNS, cfg).collect()
    assert multiset(got) == multiset(per_run_counts(src, tgt, acct, sec, cfg))
    missing = {r["run_date"]: r["break_count"] for r in got if r["break_code"] == "MISSING_IN_TARGET"}
    # S1 is missing until T1 arrives on 2026-02-04; S2 stays missing from 2026-02-03
    assert missing == {D(2026, 2, 2): 1, D(2026, 2, 3): 2, D(2026, 2, 4): 1, D(2026, 2, 5): 1}


def test_no_row_is_copied_per_run_date(spark):
    src, tgt = odd_inputs(spark)
    acct, sec = maps(spark)
    plan = parallel.parallel_run(src, tgt, acct, sec, RUNS)._jdf.queryExecution().optimizedPlan().toString()
    # the only Generate over run dates sits above the per-(code, day) aggregate
    assert plan.count("explode") == 1
    assert plan.index("explode") < plan.index("Aggregate [break_code#", plan.index("explode"))


def test_real_tables_equal_per_run_copies(spark):
    from tieout.plans import jobs
    root = data_dir("odd")
    _, s, t, a, m = jobs._core(spark, root)
    copies = parallel.parallel_run_breaks(s, t, a, m, jobs.PARALLEL_DATES, details=False).groupBy(
        "run_date", "break_code").agg(F.count(F.lit(1)).alias("break_count"))
    assert multiset(jobs.parallel_run(spark, root).collect()) == multiset(copies.collect())


def test_arrivals_need_no_join(spark):
    days = {"A": [3], "B": [5, 5, 7], "C": [9, 4, 6, 6]}
    rows = [(key, dt.date(2026, 2, day)) for key, found in days.items() for day in found]
    got = parallel.arrivals(spark.createDataFrame(rows, "legacy_trade_id string, extract_date date"))
    assert {r[0]: (r[1].day, r[2] and r[2].day) for r in got.collect()} == {"A": (3, None), "B": (5, 5), "C": (4, 6)}
    assert "Join" not in got._jdf.queryExecution().toString()

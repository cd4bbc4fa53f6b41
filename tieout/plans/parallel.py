"""Parallel running: the standard reconciliation as of several extract dates.

On run date ``d`` the inputs are the rows delivered by ``d`` (``extract_date
<= d``).  A row, once delivered, stays visible on every later run date, so
each break a run would raise is present over an interval of run dates:

* a mapping gap, a field break of a pair, a blank legacy id: from the day the
  last row involved arrived, onwards;
* a duplicate legacy id: from the day its second target arrived, onwards;
* a missing trade: from the day the source row arrived until the day the
  first target carrying its id arrived.

``parallel_run`` therefore reconciles the extracts once, with the match and
window keys of a single run, and turns every break into +1/-1 events on the
days its interval opens and closes.  The events are summed per (code, day)
with map-side combining, and only that small table (codes x calendar days)
is spread over the run dates.  No trade row is copied per run date, so the
job costs one reconciliation however many run dates are asked for.

``parallel_run_breaks`` lists the breaks of every run, one copy per run date,
for when the listing itself is wanted.
"""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout.config import ReconConfig, STANDARD
from tieout.functions.text import is_blank_id
from tieout.operators.matching import blank_targets, prefixed
from tieout.operators.rules import field_rules, first_break
from tieout.plans import reconcile as R


def weekdays(start: dt.date, end: dt.date) -> list[dt.date]:
    out, d = [], start
    while d <= end:
        if d.weekday() < 5:
            out.append(d)
        d += dt.timedelta(days=1)
    return out


def as_of_runs(df: DataFrame, run_dates: Sequence[dt.date]) -> DataFrame:
    """Each row once per run date on or after its ``extract_date``."""
    dates = F.array(*[F.lit(d) for d in run_dates])
    return df.withColumn("run_date", F.explode(F.filter(dates, lambda d: d >= F.col("extract_date"))))


def parallel_run_breaks(src, tgt, account_map, security_map, run_dates: Sequence[dt.date],
                        cfg: ReconConfig = STANDARD, details: bool = True) -> DataFrame:
    return R.reconcile(as_of_runs(src, run_dates), as_of_runs(tgt, run_dates), account_map, security_map, cfg,
                       by=["run_date"], details=details)


def _delivered_by(df: DataFrame, last: dt.date) -> DataFrame:
    """Rows some run date can see; a NULL extract date is never delivered."""
    return df.where(F.col("extract_date") <= F.lit(last))


def arrivals(keyed: DataFrame) -> DataFrame:
    """Per legacy id: the extract dates of its first and second target rows.

    ``first`` is the earliest extract date; ``second`` the date on which a
    second row carried the id (the earliest date again when two rows arrived
    together), NULL while only one row carries it.  Rows are first counted per id
    and date, with partial aggregation before the shuffle, so the window sees no
    more rows of an id than there are dates, and no targets are joined.
    """
    days = keyed.groupBy("legacy_trade_id", "extract_date").agg(F.count(F.lit(1)).alias("_n"))
    in_order = Window.partitionBy("legacy_trade_id").orderBy("extract_date")
    later = F.lead("extract_date").over(in_order)
    return days.select(
        "legacy_trade_id", F.col("extract_date").alias("first"),
        F.when(F.col("_n") >= 2, F.col("extract_date")).otherwise(later).alias("second"),
        F.row_number().over(in_order).alias("_at"),
    ).where("_at = 1").drop("_at")


def break_events(src, tgt, account_map, security_map, last_run: dt.date,
                 cfg: ReconConfig = STANDARD) -> DataFrame:
    """``(break_code, day, delta)``: +1 when a break appears, -1 when it clears.

    Each source row meets the arrival dates of its legacy id (one row per id):
    its mapping gap and MISSING_IN_TARGET open on the day it arrived, and the
    missing trade clears when the first target carrying its id arrives.  Each
    (source, target) pair raises its first field break once both rows are
    delivered.  A legacy id becomes a duplicate on its second arrival.
    """
    e = ["extract_date"]
    norm = R.looked_up_sources(_delivered_by(src, last_run), account_map, security_map, cfg, by=e)
    tw = R.targets_in_window(_delivered_by(tgt, last_run), cfg, by=e)
    keyed = tw.where(~is_blank_id(F.col("legacy_trade_id")))
    arr = arrivals(keyed)

    def event(code, day, delta):
        return F.struct(code.alias("break_code"), day.alias("day"), F.lit(delta).alias("delta"))

    s = prefixed(norm, "s_")
    arrived = F.col("s_extract_date")
    a = prefixed(arr, "a_", keep=())
    sa = s.join(a, s["s_source_trade_id"] == a["a_legacy_trade_id"], "left")
    matched = F.col("a_first").isNotNull()
    missing = F.lit("MISSING_IN_TARGET")
    per_source = sa.select(F.inline(F.array(
        event(R.gap_code(), arrived, 1),
        event(missing, arrived, 1),
        event(F.when(matched, missing), F.greatest(arrived, F.col("a_first")), -1),
    ))).where(F.col("break_code").isNotNull())

    t = prefixed(keyed, "t_", keep=())
    pairs = s.join(t, s["s_source_trade_id"] == t["t_legacy_trade_id"], "inner")
    per_pair = pairs.select(F.inline(F.array(
        event(first_break(field_rules(cfg)), F.greatest(arrived, F.col("t_extract_date")), 1),
    ))).where(F.col("break_code").isNotNull())

    dups = arr.where(F.col("second").isNotNull()).select(
        F.lit("DUP_LEGACY_ID").alias("break_code"), F.col("second").alias("day"), F.lit(1).alias("delta"))
    out = per_source.unionByName(per_pair).unionByName(dups)
    if cfg.profile != "compact":
        blanks = blank_targets(tw).select(
            F.lit("NO_LEGACY_ID").alias("break_code"), F.col("extract_date").alias("day"), F.lit(1).alias("delta"))
        out = out.unionByName(blanks)
    return out


def parallel_run(src, tgt, account_map, security_map, run_dates: Sequence[dt.date],
                 cfg: ReconConfig = STANDARD) -> DataFrame:
    """Break counts per (run_date, break_code), for codes with at least one break.

    The count on run date ``d`` is the sum of the events dated on or before
    ``d``.  Events are first summed per (code, day), so what is spread over
    the run dates is bounded by the number of codes times calendar days.
    """
    dates = F.array(*[F.lit(d) for d in sorted(set(run_dates))])
    per_day = break_events(src, tgt, account_map, security_map, max(run_dates), cfg).groupBy(
        "break_code", "day").agg(F.sum("delta").alias("delta"))
    return (
        per_day.withColumn("run_date", F.explode(F.filter(dates, lambda d: d >= F.col("day"))))
        .groupBy("run_date", "break_code").agg(F.sum("delta").cast("bigint").alias("break_count"))
        .where(F.col("break_count") > 0)
        .select("run_date", "break_code", "break_count")
    )

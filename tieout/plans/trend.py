"""Aging trend: unresolved breaks per severity and age bucket on every run date.

A break counts on run date ``d`` when it was detected on or before ``d`` and
its status at the end of ``d`` is neither CLOSED nor WAIVED.  Its status on a
day is that of its latest status event up to that day (by event time, then
event id); before its first event it is OPEN, as every break is detected.  A
break with no events at all keeps its register status from detection on.  Its
age on ``d`` is ``d`` minus its detection date, in the buckets of the aging
report.

The job never copies a break per run date.  Each break's day-level status
changes become +1/-1 steps of its unresolved flag; a step multiplied by an
age bucket's window of days is one +1/-1 pair of events.  Events are summed
per (severity, bucket, day) with map-side combining, and only that small
table (severities x buckets x days) is spread over the run dates.
"""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions.text import norm_status
from tieout.plans.lifecycle import clean_events, with_previous
from tieout.plans.reports import AGE_BUCKETS

# Age buckets in days, as in the aging report; the last one is open-ended.
TREND_BUCKETS = [*AGE_BUCKETS, (31, None, "31+")]


def _unresolved(status) -> F.Column:
    return ~F.coalesce(status.isin("CLOSED", "WAIVED"), F.lit(False))


def day_states(register: DataFrame, taxonomy: DataFrame, events: DataFrame) -> DataFrame:
    """``(break_id, severity, det, day, rank, unresolved)``: each break's state
    from its detection day, and at the end of every day with status events."""
    tax = taxonomy.select("break_code", "severity")
    reg = register.join(tax, "break_code").select(
        "break_id", "severity", F.to_date("detected_at").alias("det"), norm_status(F.col("status")).alias("_reg"),
    )
    ev = clean_events(events, register)
    last = (
        ev.join(reg.select("break_id", "det"), "break_id")
        .withColumn("day", F.greatest(F.to_date("event_ts"), F.col("det")))
        .groupBy("break_id", "day").agg(F.max(F.struct("event_ts", "event_id", "status")).alias("_last"))
    )
    with_events = ev.select("break_id").distinct().withColumn("_has", F.lit(True))
    first = reg.join(with_events, "break_id", "left").select(
        "break_id", "severity", "det", F.col("det").alias("day"), F.lit(0).alias("rank"),
        _unresolved(F.when(F.col("_has"), F.lit("OPEN")).otherwise(F.col("_reg"))).cast("int").alias("unresolved"),
    )
    later = last.join(reg.select("break_id", "severity", "det"), "break_id").select(
        "break_id", "severity", "det", "day", F.lit(1).alias("rank"),
        _unresolved(F.col("_last.status")).cast("int").alias("unresolved"),
    )
    return first.unionByName(later)


def aging_events(states: DataFrame, buckets=TREND_BUCKETS) -> DataFrame:
    """``(severity, age_bucket, day, delta)`` from each state change."""
    steps = with_previous(states, "break_id", ["day", "rank"], "unresolved", 0) \
        .withColumn("delta", F.col("unresolved") - F.col("previous_unresolved")).where(F.col("delta") != 0)
    out = []
    for lo, hi, name in buckets:
        start = F.greatest(F.col("day"), F.date_add("det", lo))
        end = F.date_add("det", hi + 1) if hi is not None else F.lit(None).cast("date")
        live = end.isNull() | (start < end)
        out.append(F.struct(F.lit(name).alias("age_bucket"), start.alias("day"),
                            F.when(live, F.col("delta")).alias("delta")))
        if hi is not None:
            out.append(F.struct(F.lit(name).alias("age_bucket"), end.alias("day"),
                                F.when(live, -F.col("delta")).alias("delta")))
    return steps.select("severity", F.inline(F.array(*out))).where(F.col("delta").isNotNull())


def break_aging_trend(register: DataFrame, taxonomy: DataFrame, events: DataFrame,
                      run_dates: Sequence[dt.date] | None = None) -> DataFrame:
    """``(run_date, severity, age_bucket, unresolved_breaks)`` for counts above zero.

    Without ``run_dates`` every day from the first to the last detection counts.
    """
    if run_dates is None:
        found = F.to_date("detected_at")
        dates = register.agg(F.sequence(F.min(found), F.max(found))).scalar()
    else:
        dates = F.array(*[F.lit(d) for d in sorted(set(run_dates))]).cast("array<date>")
    per_day = aging_events(day_states(register, taxonomy, events)).groupBy("severity", "age_bucket", "day").agg(
        F.sum("delta").alias("delta"))
    return (
        per_day.withColumn("run_date", F.explode(dates)).where(F.col("run_date") >= F.col("day"))
        .groupBy("run_date", "severity", "age_bucket").agg(F.sum("delta").cast("bigint").alias("unresolved_breaks"))
        .where(F.col("unresolved_breaks") > 0)
        .select("run_date", "severity", "age_bucket", "unresolved_breaks")
    )

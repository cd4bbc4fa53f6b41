"""Break lifecycle: status events, transitions, waivers and closure evidence.

Statuses are free text; lifecycle logic compares them trimmed and upper-cased.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.text import has_text, norm_status
from tieout.operators.numbering import number_partitions

# The lifecycle path, and the moves it allows (including a failed retest
# going back to remediation).
LIFECYCLE = ["OPEN", "INVESTIGATION", "REMEDIATION", "RETEST", "CLOSED"]
ALLOWED_MOVES = [
    ("OPEN", "INVESTIGATION"),
    ("INVESTIGATION", "REMEDIATION"),
    ("REMEDIATION", "RETEST"),
    ("RETEST", "CLOSED"),
    ("RETEST", "REMEDIATION"),
]


def clean_events(events: DataFrame, register: DataFrame) -> DataFrame:
    """Events with a status, one per event id, for breaks in the register."""
    ids = register.select("break_id").distinct()
    return (
        events.where(F.col("status").isNotNull())
        .dropDuplicates(["event_id"])
        .join(ids, "break_id", "left_semi")
        .withColumn("status", norm_status(F.col("status")))
    )


def latest_event(events: DataFrame) -> DataFrame:
    """Latest event per break (event time, then larger event id), and the count.

    A grouped max over a struct: partial aggregation keeps one row per break
    per partition before the shuffle.
    """
    return events.groupBy("break_id").agg(
        F.max(F.struct("event_ts", "event_id", "status")).alias("_last"),
        F.count_distinct("event_id").alias("event_count"),
    )


def break_lifecycle(register: DataFrame, events: DataFrame) -> DataFrame:
    ev = latest_event(clean_events(events, register))
    reg = register.select("break_id", "status")
    return reg.join(ev, "break_id", "left").select(
        "break_id",
        F.coalesce(F.col("_last.status"), norm_status(F.col("status"))).alias("current_status"),
        F.col("_last.event_ts").alias("last_event_ts"),
        F.coalesce(F.col("event_count"), F.lit(0)).cast("long").alias("event_count"),
    )


def _allowed(frm: Column, to: Column) -> Column:
    cond = F.lit(False)
    for a, b in ALLOWED_MOVES:
        cond = cond | ((frm == a) & (to == b))
    return cond


def with_previous(df: DataFrame, key: str, order: list[str], value: str, default) -> DataFrame:
    """``df`` plus ``previous_<value>``: the value of the row before it within
    the same ``key`` by ``order``, or ``default`` for the first row of a key.

    The rows are range-partitioned and sorted on (key, order) and cut to a
    checkpoint, numbered densely in that order (per-partition offsets), and
    joined to their predecessor on number minus one.  A key with a very large
    share of all rows is spread over many range partitions instead of one
    window task, and the join is on unique numbers, so it cannot skew.  The
    order columns must make rows of a key distinct.
    """
    cols = [key, *order]
    staged = df.repartitionByRange(*cols).sortWithinPartitions(*cols).checkpoint(eager=True)
    numbered = number_partitions(staged, "_seq")
    prev = numbered.select(
        (F.col("_seq") + 1).alias("_seq"), F.col(key).alias("_prev_key"), F.col(value).alias("_prev_value"),
    )
    previous = F.when(F.col("_prev_key") == F.col(key), F.col("_prev_value")).otherwise(F.lit(default))
    return numbered.join(prev, "_seq", "left").withColumn("previous_" + value, previous) \
        .drop("_seq", "_prev_key", "_prev_value")


def previous_status(events: DataFrame) -> DataFrame:
    """Each event with the status before it: the previous event's status of
    the same break by (event time, event id), or OPEN for its first event."""
    moves = with_previous(events, "break_id", ["event_ts", "event_id"], "status", "OPEN")
    return moves.select(
        "break_id", "event_id", F.col("previous_status").alias("from_status"), F.col("status").alias("to_status"),
    )


def status_transition_violations(register: DataFrame, events: DataFrame) -> DataFrame:
    """Every move outside the lifecycle; the status after it is still its target.

    The status before an event is the previous event's status (OPEN for the
    first); an event repeating the current status is not a move.
    """
    moves = previous_status(clean_events(events, register))
    return moves.where(
        (F.col("from_status") != F.col("to_status")) & ~_allowed(F.col("from_status"), F.col("to_status"))
    )


def valid_waivers(waivers: DataFrame) -> DataFrame:
    return waivers.where(has_text(F.col("approver")) & has_text(F.col("evidence_ref")))


def apply_waivers(register: DataFrame, waivers: DataFrame) -> DataFrame:
    """Breaks with a valid waiver become WAIVED unless already closed."""
    waived = valid_waivers(waivers).select("break_id").distinct().withColumn("_w", F.lit(True))
    j = register.join(waived, "break_id", "left")
    status = F.when(
        F.col("_w").isNotNull() & (norm_status(F.col("status")) != "CLOSED"), F.lit("WAIVED")
    ).otherwise(F.col("status"))
    return j.withColumn("status", status).drop("_w")


def waiver_audit(register: DataFrame, waivers: DataFrame) -> DataFrame:
    """Waivers that cannot count as approved exceptions, one row per problem."""
    reg = register.groupBy("break_id").agg(
        F.max(norm_status(F.col("status")) == "CLOSED").alias("_closed")
    )
    j = waivers.join(reg, "break_id", "left")
    problems = F.array(
        F.when(~has_text(F.col("approver")), F.lit("NO_APPROVER")),
        F.when(~has_text(F.col("evidence_ref")), F.lit("NO_EVIDENCE")),
        F.when(F.col("_closed").isNull(), F.lit("UNKNOWN_BREAK")),
        F.when(F.col("_closed"), F.lit("BREAK_CLOSED")),
    )
    return (
        j.select("waiver_id", "break_id", F.explode(problems).alias("problem"))
        .where(F.col("problem").isNotNull())
    )


# Evidence each severity needs before a break may count as resolved.  A MED
# break needs a rationale plus either a plan or a waiver.
EVIDENCE_REQUIRED = {
    "HIGH": [["ROOT_CAUSE"], ["REMEDIATION"], ["RETEST"], ["SIGNOFF_NOTE"]],
    "MED": [["RATIONALE"], ["PLAN", "WAIVER"]],
    "LOW": [["EXPLANATION"], ["CLOSURE_NOTE"]],
}


def _requirements(spark) -> DataFrame:
    """One row per (severity, requirement, item that satisfies it)."""
    rows = []
    for sev, reqs in EVIDENCE_REQUIRED.items():
        for alts in reqs:
            rows.extend((sev, "_OR_".join(alts), item) for item in alts)
    return spark.createDataFrame(rows, "severity string, missing_item string, item string")


def evidence_gaps(register: DataFrame, taxonomy: DataFrame, evidence: DataFrame) -> DataFrame:
    """Resolved (CLOSED or WAIVED) breaks missing required evidence items.

    Each resolved break meets the few items its severity accepts; a left join
    to the recorded items marks which are present, and a grouped maximum per
    (break, requirement) finds the requirements with none.  No break's items
    are gathered into one value, so a break with many records stays cheap.
    """
    spark = register.sparkSession
    tax = taxonomy.select("break_code", "severity")
    resolved = register.where(norm_status(F.col("status")).isin("CLOSED", "WAIVED")).join(tax, "break_code")
    have = (
        evidence.where(has_text(F.col("note")))
        .select("break_id", norm_status(F.col("item")).alias("item"))
        .distinct()
        .withColumn("_have", F.lit(True))
    )
    req = F.broadcast(_requirements(spark))
    j = resolved.select("break_id", "severity").join(req, "severity").join(have, ["break_id", "item"], "left")
    met = j.groupBy("break_id", "severity", "missing_item").agg(
        F.max(F.coalesce(F.col("_have"), F.lit(False))).alias("_met"))
    return met.where(~F.col("_met")).select("break_id", "severity", "missing_item")

"""The audit file of each break: everything recorded about it, in order of time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.identity import IDENTITY

ENTRY = ["entry_ts", "kind", "entry_id", "who", "what", "note"]


def _entry(kind: str, ts: str, entry_id: str, who: str | None, what: str, note: str | None) -> Column:
    text = lambda c: (F.lit(None) if c is None else F.col(c)).cast("string")
    # Entries without a time sort last.
    return F.struct(F.col(ts).isNull().alias("undated"), F.col(ts).alias("entry_ts"), F.lit(kind).alias("kind"),
                    F.col(entry_id).alias("entry_id"), text(who).alias("who"), text(what).alias("what"),
                    text(note).alias("note")).alias("entry")


def break_dossier(register: DataFrame, taxonomy: DataFrame, events: DataFrame, evidence: DataFrame,
                  waivers: DataFrame) -> DataFrame:
    """One row per break with its ``timeline`` over all runs, although every run gave it a new id.

    The timeline holds each detection, and each status change, evidence item and
    waiver filed under any of the break's ids.  Events and evidence delivered
    again count once.  ``break_id`` is the id of the latest detection.
    """
    ids = register.select("break_id", *IDENTITY).distinct()
    detected = register.select(*IDENTITY, F.struct("detected_at", "break_id").alias("run"),
                               _entry("DETECTED", "detected_at", "break_id", None, "status", "details"))
    filed = [
        events.dropDuplicates(["event_id"]).select(
            "break_id", _entry("STATUS", "event_ts", "event_id", "changed_by", "status", None)),
        evidence.dropDuplicates(["evidence_id"]).select(
            "break_id", _entry("EVIDENCE", "recorded_ts", "evidence_id", None, "item", "note")),
        waivers.select("break_id", _entry("WAIVER", "approved_ts", "waiver_id", "approver", "evidence_ref", "reason")),
    ]
    entries = filed[0].unionByName(filed[1]).unionByName(filed[2]).join(ids, "break_id").select(*IDENTITY, "entry")
    found = detected.unionByName(entries, allowMissingColumns=True).groupBy(*IDENTITY).agg(
        F.max("run").alias("run"), F.sort_array(F.collect_list("entry")).alias("entries"))
    timeline = F.transform("entries", lambda e: F.struct(*[e[c].alias(c) for c in ENTRY]))
    return found.join(taxonomy.select("break_code", "severity", "owner_team"), "break_code", "left").select(
        "run.break_id", *IDENTITY, "severity", "owner_team", timeline.alias("timeline"))

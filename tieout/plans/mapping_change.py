"""Crosswalk changes: suggested mappings and the breaks a change would move.

``suggest_mappings`` proposes a target id for each in-window source account
(or security) that has no non-NULL mapping: the id most often carried by the
targets its trades are matched to by legacy id (the smaller id on a tie).

``mapping_change_impact`` compares two versions of the crosswalks.  Only
source trades whose account or security maps differently can change their
breaks, and only targets carrying their ids as legacy ids meet them, so just
those rows are reconciled under both versions; every other break is the same
under both and cancels.  The two break multisets are counted per break and
compared with one full outer join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.config import ReconConfig, STANDARD
from tieout.functions.text import is_blank_id
from tieout.plans import reconcile as R

BREAK_KEY = ["break_code", "source_trade_id", "target_trade_id"]
_MAPS = {
    "account": ("account_id", "source_account_id", "target_account_id"),
    "security": ("security_id", "source_security_id", "target_security_id"),
}


def suggest_mappings(src: DataFrame, tgt: DataFrame, account_map: DataFrame, security_map: DataFrame,
                     kind: str, cfg: ReconConfig = STANDARD) -> DataFrame:
    """``(source id, suggested target id, supporting_pairs)`` for unmapped ids of ``kind``."""
    col, key, target = _MAPS[kind]
    m = account_map if kind == "account" else security_map
    mapped = m.where(F.col(target).isNotNull()).select(F.col(key).alias("_k")).distinct()
    s = R.sources_in_window(src, cfg).select("source_trade_id", F.col(col).alias("_sid"))
    s = s.join(mapped, s["_sid"] == mapped["_k"], "left_anti")
    t = R.targets_in_window(tgt, cfg).where(~is_blank_id(F.col("legacy_trade_id")) & F.col(col).isNotNull()) \
        .select("legacy_trade_id", F.col(col).alias("_tid"))
    votes = s.join(t, s["source_trade_id"] == t["legacy_trade_id"]).groupBy("_sid", "_tid").agg(
        F.count(F.lit(1)).alias("_n"))
    best = votes.groupBy("_sid").agg(F.max("_n").alias("_top"))
    top = votes.join(best, "_sid").where(F.col("_n") == F.col("_top")).groupBy("_sid").agg(
        F.min("_tid").alias(target), F.max("_n").alias("supporting_pairs"))
    return top.select(F.col("_sid").alias(key), target, F.col("supporting_pairs").cast("long"))


def apply_suggestions(current: DataFrame, suggestions: DataFrame, kind: str) -> DataFrame:
    """The crosswalk with each suggested id's rows replaced by its suggestion."""
    _, key, target = _MAPS[kind]
    keep = current.join(suggestions.select(key), key, "left_anti").select(key, target)
    return keep.unionByName(suggestions.select(key, target))


def changed_ids(current: DataFrame, proposed: DataFrame, key: str, target: str) -> DataFrame:
    """Source ids whose multiset of mapping rows differs between versions."""
    c = current.groupBy(key, target).agg(F.count(F.lit(1)).alias("_c"))
    p = proposed.groupBy(key, target).agg(F.count(F.lit(1)).alias("_p")).select(
        F.col(key).alias("_pk"), F.col(target).alias("_pt"), "_p")
    j = c.join(p, F.col(key).eqNullSafe(F.col("_pk")) & F.col(target).eqNullSafe(F.col("_pt")), "full")
    diff = ~F.coalesce(F.col("_c"), F.lit(0)).eqNullSafe(F.coalesce(F.col("_p"), F.lit(0)))
    return j.where(diff).select(F.coalesce(F.col(key), F.col("_pk")).alias("_id")).distinct()


def _flag(df: DataFrame, ids: DataFrame, col: str, name: str) -> DataFrame:
    return df.join(ids.withColumn(name, F.lit(True)), df[col] == ids["_id"], "left").drop("_id")


def _counted(breaks: DataFrame, name: str) -> DataFrame:
    return breaks.groupBy(*BREAK_KEY).agg(F.count(F.lit(1)).alias(name))


def _same(a: str, b: str) -> Column:
    return F.col(a).eqNullSafe(F.col(b))


def mapping_change_impact(src: DataFrame, tgt: DataFrame, account_map: DataFrame, security_map: DataFrame,
                          new_account_map: DataFrame, new_security_map: DataFrame,
                          cfg: ReconConfig = STANDARD) -> DataFrame:
    """``(break_code, source_trade_id, target_trade_id, outcome, breaks)``.

    ``outcome`` is CLEARED when the new crosswalks raise that break fewer
    times than the current ones, CREATED when more; ``breaks`` is by how many.
    """
    acc = changed_ids(account_map, new_account_map, "source_account_id", "target_account_id")
    sec = changed_ids(security_map, new_security_map, "source_security_id", "target_security_id")
    s = _flag(_flag(src, acc, "account_id", "_a"), sec, "security_id", "_s")
    s = s.where(F.col("_a").isNotNull() | F.col("_s").isNotNull()).drop("_a", "_s")
    ids = s.select(F.col("source_trade_id").alias("_sid")).distinct()
    t = tgt.join(ids, tgt["legacy_trade_id"] == ids["_sid"], "left_semi")
    before = _counted(R.reconcile(s, t, account_map, security_map, cfg, details=False), "_b")
    after = _counted(R.reconcile(s, t, new_account_map, new_security_map, cfg, details=False), "_a") \
        .select(*[F.col(c).alias("_x_" + c) for c in BREAK_KEY], "_a")
    j = before.join(after, _same("break_code", "_x_break_code") & _same("source_trade_id", "_x_source_trade_id")
                    & _same("target_trade_id", "_x_target_trade_id"), "full")
    diff = F.coalesce(F.col("_a"), F.lit(0)) - F.coalesce(F.col("_b"), F.lit(0))
    return j.where(diff != 0).select(
        *[F.coalesce(F.col(c), F.col("_x_" + c)).alias(c) for c in BREAK_KEY],
        F.when(diff > 0, F.lit("CREATED")).otherwise(F.lit("CLEARED")).alias("outcome"),
        F.abs(diff).cast("long").alias("breaks"),
    )


def suggested_mapping_impact(src: DataFrame, tgt: DataFrame, account_map: DataFrame, security_map: DataFrame,
                             cfg: ReconConfig = STANDARD) -> DataFrame:
    """Impact of applying every suggested mapping to both crosswalks.

    The proposed crosswalks are cut to a checkpoint in the shared checkpoint
    folder: each is read by both the change detection and the second run, and
    would otherwise recompute its suggestions from the extracts each time.
    """
    new_am = apply_suggestions(account_map, suggest_mappings(src, tgt, account_map, security_map, "account", cfg),
                               "account").checkpoint(eager=True)
    new_sm = apply_suggestions(security_map,
                               suggest_mappings(src, tgt, account_map, security_map, "security", cfg),
                               "security").checkpoint(eager=True)
    return mapping_change_impact(src, tgt, account_map, security_map, new_am, new_sm, cfg)

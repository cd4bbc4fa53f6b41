"""The reconciliation run: five checks over the window, as one Spark plan.

Checks (each a separate function, and together the fused ``reconcile``):

* mapping gaps      - a source trade whose account or security has no mapping;
* missing in target - no target carries the source id as its legacy id;
* no legacy id      - a target whose legacy id is NULL or '';
* duplicate ids     - a legacy id held by more than one target row;
* field breaks      - the first failed field rule of each legacy-id pair.

``reconcile`` computes all five with one scan of each extract: the source is
looked up once; one grouped count of the targets per legacy id serves the
mapping-gap, missing and duplicate checks, and one pair join the field rules.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.config import ReconConfig, STANDARD
from tieout.functions import text
from tieout.operators.matching import blank_targets, legacy_pairs, prefixed
from tieout.operators.normalize import normalize_ids
from tieout.operators.rules import (
    field_rules, first_break, quantity_tolerances, raw_flag_columns,
)
from tieout.operators.window import window_filter

BREAK_COLS = ["break_code", "source_trade_id", "target_trade_id", "details"]
TRADE_COLS = [
    "trade_date", "settle_date", "account_id", "security_id", "side", "quantity",
    "price", "gross_amount", "currency", "trader", "status",
]


def sources_in_window(src: DataFrame, cfg: ReconConfig = STANDARD, by=()) -> DataFrame:
    return window_filter(src, cfg).select(*by, "source_trade_id", *TRADE_COLS)


def targets_in_window(tgt: DataFrame, cfg: ReconConfig = STANDARD, by=()) -> DataFrame:
    return window_filter(tgt, cfg).select(*by, "target_trade_id", "legacy_trade_id", *TRADE_COLS)


def looked_up_sources(src, account_map, security_map, cfg: ReconConfig = STANDARD, by=()) -> DataFrame:
    """In-window source rows with their expected target ids (repeats kept)."""
    return normalize_ids(sources_in_window(src, cfg, by), account_map, security_map)


def _breaks(df: DataFrame, code, src: Column, tgt: Column, details: Column) -> DataFrame:
    code = F.lit(code) if isinstance(code, str) else code
    return df.select(
        code.alias("break_code"),
        src.cast("string").alias("source_trade_id"),
        tgt.cast("string").alias("target_trade_id"),
        details.alias("details"),
    )


def gap_code() -> Column:
    """An unmapped account hides an unmapped security."""
    return F.when(F.col("exp_account_id").isNull(), F.lit("MAP_MISSING_ACCT")).when(
        F.col("exp_security_id").isNull(), F.lit("MAP_MISSING_SEC")
    )


# ---- the checks, one by one -------------------------------------------------

def mapping_gap_breaks(norm: DataFrame, sep: str = "; ") -> DataFrame:
    gaps = norm.where(F.col("exp_account_id").isNull() | F.col("exp_security_id").isNull())
    return _breaks(
        gaps, gap_code(), F.col("source_trade_id"), F.lit(None),
        text.mapping_gap_details(F.col("account_id"), F.col("security_id"), sep),
    )


def missing_in_target(norm: DataFrame, tgt_w: DataFrame) -> DataFrame:
    keys = tgt_w.where(~text.is_blank_id(F.col("legacy_trade_id"))).select("legacy_trade_id").distinct()
    missing = norm.join(keys, norm["source_trade_id"] == keys["legacy_trade_id"], "left_anti")
    return _breaks(missing, "MISSING_IN_TARGET", F.col("source_trade_id"), F.lit(None), F.lit(text.MISSING_TEXT))


def no_legacy_id_breaks(tgt_w: DataFrame) -> DataFrame:
    return _breaks(
        blank_targets(tgt_w), "NO_LEGACY_ID", F.lit(None), F.col("target_trade_id"), F.lit(text.NO_LEGACY_TEXT)
    )


def duplicate_legacy_ids(tgt_w: DataFrame) -> DataFrame:
    counts = (
        tgt_w.where(~text.is_blank_id(F.col("legacy_trade_id")))
        .groupBy("legacy_trade_id").agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )
    return _breaks(counts, "DUP_LEGACY_ID", F.col("legacy_trade_id"), F.lit(None), text.duplicate_details(F.col("n")))


def _with_quantity_tolerance(pairs: DataFrame, quantity_rules: DataFrame | None):
    if quantity_rules is None:
        return pairs, None
    tol = quantity_tolerances(quantity_rules).select(
        F.col("source_security_id").alias("_qr_key"), F.col("quantity_tol").alias("_qty_tol")
    )
    pairs = pairs.join(tol, pairs["s_security_id"] == tol["_qr_key"], "left").drop("_qr_key")
    return pairs, F.coalesce(F.col("_qty_tol"), F.lit(0).cast("decimal(20,6)"))


def field_breaks(norm: DataFrame, tgt_w: DataFrame, cfg: ReconConfig = STANDARD,
                 quantity_rules: DataFrame | None = None) -> DataFrame:
    pairs, tol = _with_quantity_tolerance(legacy_pairs(norm, tgt_w), quantity_rules)
    classified = pairs.withColumn("_code", first_break(field_rules(cfg, tol))).where(F.col("_code").isNotNull())
    return _breaks(
        classified, F.col("_code"), F.col("s_source_trade_id"), F.col("t_target_trade_id"),
        text.field_details(with_side=cfg.profile != "compact"),
    )


def raw_field_flags(norm: DataFrame, tgt_w: DataFrame, cfg: ReconConfig = STANDARD) -> DataFrame:
    pairs = legacy_pairs(norm, tgt_w)
    return pairs.select(
        F.col("s_source_trade_id").alias("source_trade_id"),
        F.col("t_target_trade_id").alias("target_trade_id"),
        *raw_flag_columns(cfg),
    )


def reconcile_union(src, tgt, account_map, security_map, cfg: ReconConfig = STANDARD) -> DataFrame:
    """Plain union of the five checks; the reference plan ``reconcile`` must equal."""
    norm = looked_up_sources(src, account_map, security_map, cfg)
    tw = targets_in_window(tgt, cfg)
    compact = cfg.profile == "compact"
    parts = [
        mapping_gap_breaks(norm, ", " if compact else "; "),
        missing_in_target(norm, tw),
        duplicate_legacy_ids(tw),
        field_breaks(norm, tw, cfg),
    ]
    if not compact:
        parts.append(no_legacy_id_breaks(tw))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---- the fused run ----------------------------------------------------------

def reconcile(src: DataFrame, tgt: DataFrame, account_map: DataFrame, security_map: DataFrame,
              cfg: ReconConfig = STANDARD, quantity_rules: DataFrame | None = None,
              by: Sequence[str] = (), carry: Sequence[str] = (), details: bool = True) -> DataFrame:
    """All breaks of one run: ``(break_code, source_trade_id, target_trade_id, details)``.

    ``by`` names key columns present on both extracts (for example a run
    date) that split the data into independent runs in the same job; they
    lead the output.  ``carry`` names source columns copied onto each break
    raised from a source row (NULL on target-only breaks).
    ``quantity_rules`` relaxes the quantity rule per source security.
    ``details=False`` leaves the diagnostic text NULL, for jobs that only
    count breaks.

    Plan: the window filters reach both Parquet scans, and each extract is
    read once.  Targets with a usable legacy id are counted per id with a
    two-phase aggregate (map-side partial counts, so a legacy id held by a
    third of all targets is still summed by many tasks).  Those counts give
    three checks in one place: the looked-up source rows are left-joined to
    them (one row per id, so the join cannot multiply or skew on the target
    side) and each source row emits its mapping gap and, when its id has no
    count, MISSING_IN_TARGET; ids counted more than once are DUP_LEGACY_ID.
    Field breaks come from the inner join of source rows to target rows on
    the legacy id, which adaptive execution may split on both sides when an
    id is hot.  The source rows are hash-partitioned on their id once; both
    joins read that same exchange.  Blank legacy ids come from a filtered
    narrow scan.
    """
    by, carry = list(by), list(carry)
    compact = cfg.profile == "compact"
    norm = looked_up_sources(src, account_map, security_map, cfg, by)
    tw = targets_in_window(tgt, cfg, by)
    keyed = tw.where(~text.is_blank_id(F.col("legacy_trade_id")))
    counts = keyed.groupBy(*by, "legacy_trade_id").agg(F.count(F.lit(1)).alias("_cnt"))

    s = prefixed(norm, "s_")
    null = F.lit(None).cast("string")
    carried = [F.col("s_" + c).alias(c) for c in carry]
    by_cols = [F.col("s_" + b).alias(b) for b in by]

    c = prefixed(counts, "c_", keep=())
    cond = s["s_source_trade_id"] == c["c_legacy_trade_id"]
    for b in by:
        cond = cond & (s["s_" + b] == c["c_" + b])
    sc = s.join(c, cond, "left")
    gap_text = text.mapping_gap_details(F.col("s_account_id"), F.col("s_security_id"), ", " if compact else "; ")
    missing = F.when(F.col("c__cnt").isNull(), F.lit("MISSING_IN_TARGET"))
    per_source = sc.select(
        *by_cols,
        F.inline(F.array(
            F.struct(gap_code().alias("break_code"), F.col("s_source_trade_id").alias("source_trade_id"),
                     null.alias("target_trade_id"), (gap_text if details else null).alias("details"), *carried),
            F.struct(missing.alias("break_code"), F.col("s_source_trade_id").alias("source_trade_id"),
                     null.alias("target_trade_id"),
                     (F.lit(text.MISSING_TEXT) if details else null).alias("details"), *carried),
        ))
    ).where(F.col("break_code").isNotNull())

    t = prefixed(keyed, "t_", keep=())
    cond = s["s_source_trade_id"] == t["t_legacy_trade_id"]
    for b in by:
        cond = cond & (s["s_" + b] == t["t_" + b])
    pairs, tol = _with_quantity_tolerance(s.join(t, cond, "inner"), quantity_rules)
    field_text = text.field_details(with_side=not compact) if details else null
    per_pair = pairs.select(
        *by_cols, first_break(field_rules(cfg, tol)).alias("break_code"),
        F.col("s_source_trade_id").alias("source_trade_id"), F.col("t_target_trade_id").alias("target_trade_id"),
        field_text.alias("details"), *carried,
    ).where(F.col("break_code").isNotNull())

    no_carry = [F.lit(None).cast(norm.schema[c].dataType).alias(c) for c in carry]
    dups = counts.where(F.col("_cnt") > 1).select(
        *by, F.lit("DUP_LEGACY_ID").alias("break_code"), F.col("legacy_trade_id").alias("source_trade_id"),
        null.alias("target_trade_id"), text.duplicate_details(F.col("_cnt")).alias("details"), *no_carry,
    )
    out = per_source.unionByName(per_pair).unionByName(dups)
    if not compact:
        blanks = blank_targets(tw).select(
            *by, F.lit("NO_LEGACY_ID").alias("break_code"), null.alias("source_trade_id"),
            F.col("target_trade_id"), F.lit(text.NO_LEGACY_TEXT).alias("details"), *no_carry,
        )
        out = out.unionByName(blanks)
    return out

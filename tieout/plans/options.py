"""Reconciliation with the documented optional controls switched on.

* replays are removed from the source (latest version of each trade);
* only the eligible population is reconciled (CONFIRMED, not excluded);
* target rows delivered twice count once;
* quantities compare within a per-security rounding tolerance;
* a currency rule runs after the date rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.config import ReconConfig, STANDARD
from tieout.operators.population import dedupe_replays, eligible_population
from tieout.operators.matching import legacy_pairs
from tieout.operators.rules import currency_diff, quantity_tolerances
from tieout.operators.window import window_filter
from tieout.plans import reconcile as R


def reconcile_with_options(src, tgt, account_map, security_map, exclusions, quantity_rules,
                           cfg: ReconConfig = STANDARD) -> DataFrame:
    cfg = cfg.with_(currency_check=True)
    current = dedupe_replays(src)
    in_scope = eligible_population(current, exclusions, cfg).where(F.col("exclusion_reason").isNull()) \
        .drop("exclusion_reason")
    targets = window_filter(tgt, cfg).dropDuplicates(["target_trade_id"])
    return R.reconcile(in_scope, targets, account_map, security_map, cfg, quantity_rules=quantity_rules)


def quantity_rounding_breaks(src, tgt, account_map, security_map, quantity_rules,
                             cfg: ReconConfig = STANDARD) -> DataFrame:
    """Pairs whose quantity differs by more than their security's tolerance."""
    pairs = legacy_pairs(R.looked_up_sources(src, account_map, security_map, cfg), R.targets_in_window(tgt, cfg))
    tol = quantity_tolerances(quantity_rules).select(
        F.col("source_security_id").alias("_k"), F.col("quantity_tol").alias("_tol")
    )
    j = pairs.join(tol, pairs["s_security_id"] == tol["_k"], "left")
    t = F.coalesce(F.col("_tol"), F.lit(0).cast("decimal(20,6)"))
    diff = F.col("t_quantity") - F.col("s_quantity")
    return j.where(F.abs(diff) > t).select(
        F.col("s_source_trade_id").alias("source_trade_id"), F.col("t_target_trade_id").alias("target_trade_id"),
        diff.cast("decimal(21,6)").alias("quantity_diff"), t.cast("decimal(20,6)").alias("quantity_tol"),
    )


def currency_mismatch(src, tgt, account_map, security_map, cfg: ReconConfig = STANDARD) -> DataFrame:
    pairs = legacy_pairs(R.looked_up_sources(src, account_map, security_map, cfg), R.targets_in_window(tgt, cfg))
    return pairs.where(currency_diff()).select(
        F.lit("MISMATCH_CURRENCY").alias("break_code"),
        F.col("s_source_trade_id").alias("source_trade_id"), F.col("t_target_trade_id").alias("target_trade_id"),
        F.col("s_currency").alias("source_currency"), F.col("t_currency").alias("target_currency"),
    )


INFORMATIONAL_FIELDS = ["trader", "status"]


def informational_diffs(src, tgt, account_map, security_map, cfg: ReconConfig = STANDARD) -> DataFrame:
    """Trader and status differences of legacy-id pairs, reported without breaks."""
    pairs = legacy_pairs(R.looked_up_sources(src, account_map, security_map, cfg), R.targets_in_window(tgt, cfg))
    rows = F.inline(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col("s_" + f).alias("source_value"), F.col("t_" + f).alias("target_value"))
        for f in INFORMATIONAL_FIELDS
    ]))
    return pairs.select(
        F.col("s_source_trade_id").alias("source_trade_id"), F.col("t_target_trade_id").alias("target_trade_id"), rows
    ).where(~F.col("source_value").eqNullSafe(F.col("target_value")))

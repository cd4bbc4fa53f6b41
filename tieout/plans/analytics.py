"""Operational reports around a run: who carries breaks, what is unmapped,
orphaned, late, or explained, and quick estimates for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout.config import ReconConfig, STANDARD
from tieout.functions.text import is_blank_id
from tieout.operators.matching import legacy_pairs
from tieout.operators.population import exclusion_reasons
from tieout.operators.rules import RAW_FLAGS, raw_flag_columns
from tieout.operators.window import window_filter
from tieout.plans import reconcile as R
from tieout.plans.signoff import unmapped_ids

SOURCE_ROW_CODES = ["DUP_LEGACY_ID", "NO_LEGACY_ID"]


def top_break_accounts(src, tgt, account_map, security_map, cfg: ReconConfig = STANDARD, k: int = 20) -> DataFrame:
    """The ``k`` source accounts with the most breaks raised from their trades.

    Aggregation is two-phase, so the hot house account is reduced on the map
    side; the top-k keeps ``k`` rows per partition before the final merge.
    """
    breaks = R.reconcile(src, tgt, account_map, security_map, cfg, carry=["account_id"]) \
        .where(~F.col("break_code").isin(*SOURCE_ROW_CODES))
    per = breaks.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("break_count"), F.count_distinct("source_trade_id").alias("trades")
    )
    top = per.orderBy(F.col("break_count").desc(), F.col("account_id")).limit(k)
    w = Window.orderBy(F.col("break_count").desc(), F.col("account_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "account_id", "break_count", "trades")


def unmapped_ids_report(src, account_map, security_map, cfg: ReconConfig = STANDARD) -> DataFrame:
    return unmapped_ids(window_filter(src, cfg), account_map, security_map).groupBy("map_name", "source_id").agg(
        F.count(F.lit(1)).alias("trade_rows"),
        F.min("trade_date").alias("first_trade_date"), F.max("trade_date").alias("last_trade_date"),
    )


def orphan_target_trades(src, tgt, cfg: ReconConfig = STANDARD) -> DataFrame:
    """Targets whose legacy id matches no in-window source; such rows raise no break."""
    s_win = window_filter(src, cfg).select(F.col("source_trade_id").alias("_id")).distinct()
    s_any = src.select(F.col("source_trade_id").alias("_id2")).distinct().withColumn("_any", F.lit(True))
    t = window_filter(tgt, cfg).where(~is_blank_id(F.col("legacy_trade_id")))
    orphans = t.join(s_win, t["legacy_trade_id"] == s_win["_id"], "left_anti")
    j = orphans.join(s_any, orphans["legacy_trade_id"] == s_any["_id2"], "left")
    return j.select("target_trade_id", "legacy_trade_id", "trade_date",
                    F.coalesce(F.col("_any"), F.lit(False)).alias("source_exists_any_date"))


def accuracy_by_trade_date(src, tgt, account_map, security_map, cfg: ReconConfig = STANDARD) -> DataFrame:
    pairs = legacy_pairs(R.looked_up_sources(src, account_map, security_map, cfg), R.targets_in_window(tgt, cfg))
    flags = pairs.select(F.col("s_trade_date").alias("trade_date"), *raw_flag_columns(cfg))
    any_flag = F.lit(False)
    for f in RAW_FLAGS:
        any_flag = any_flag | F.col(f)
    agg = flags.groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("matched_pairs"), F.count_if(any_flag).alias("mismatched_pairs")
    )
    return agg.select(
        "trade_date", F.col("matched_pairs").cast("long"), F.col("mismatched_pairs").cast("long"),
        ((F.col("matched_pairs") - F.col("mismatched_pairs")).cast("double") / F.col("matched_pairs"))
        .alias("match_rate"),
    )


def exclusion_reconciliation(src, tgt, account_map, security_map, exclusions,
                             cfg: ReconConfig = STANDARD) -> DataFrame:
    """Each missing source id with its exclusion reason and approval, if any."""
    missing = R.missing_in_target(
        R.looked_up_sources(src, account_map, security_map, cfg), R.targets_in_window(tgt, cfg)
    ).select("source_trade_id").distinct()
    ex = exclusion_reasons(exclusions)
    return missing.join(ex, "source_trade_id", "left").select(
        "source_trade_id", F.col("_excl_reason").alias("reason"),
        F.coalesce(F.col("_approved"), F.lit(False)).alias("approved"),
    )


def late_arrivals(src, cfg: ReconConfig = STANDARD) -> DataFrame:
    """In-window trades whose first delivery came after the window closed."""
    per = window_filter(src, cfg).groupBy("source_trade_id").agg(
        F.min("trade_date").alias("trade_date"), F.min("extract_date").alias("first_extract_date")
    )
    return per.where(F.col("first_extract_date") > F.lit(cfg.end)).select(
        "source_trade_id", "trade_date", "first_extract_date",
        F.datediff("first_extract_date", "trade_date").cast("int").alias("days_late"),
    )


def approx_distinct_break_trades(src, tgt, account_map, security_map, cfg: ReconConfig = STANDARD,
                                 rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct trades per break code (exact row counts)."""
    breaks = R.reconcile(src, tgt, account_map, security_map, cfg)
    return breaks.groupBy("break_code").agg(
        F.count(F.lit(1)).alias("break_rows"),
        F.approx_count_distinct("source_trade_id", rsd).cast("double").alias("source_trades_est"),
        F.approx_count_distinct("target_trade_id", rsd).cast("double").alias("target_trades_est"),
    )


def approx_price_diff_quantiles(src, tgt, cfg: ReconConfig = STANDARD, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of |price difference| of legacy-id pairs per currency.

    ``percentile_approx`` returns values that occur in the group, with rank
    error at most 1/``accuracy`` of the group size.
    """
    pairs = legacy_pairs(R.sources_in_window(src, cfg), R.targets_in_window(tgt, cfg))
    d = pairs.where(F.col("s_price").isNotNull() & F.col("t_price").isNotNull()).select(
        F.col("s_currency").alias("currency"),
        F.abs(F.col("t_price") - F.col("s_price")).cast("decimal(21,10)").alias("d"),
    )
    q = F.percentile_approx("d", [0.5, 0.9, 0.99], accuracy)
    return d.groupBy("currency").agg(F.count(F.lit(1)).alias("pairs"), q.alias("_q")).select(
        "currency", "pairs",
        *[F.col("_q")[i].cast("decimal(21,10)").alias(n) for i, n in enumerate(["p50", "p90", "p99"])],
    )

"""Settlement-cycle control on the settle dates of both extracts.

The tables carry no settlement calendar, so each currency's standard cycle is
taken from the source extract: the business-day lag from trade date to settle
date that most in-window source trades of that currency have (the shorter lag
on a tie).  Every in-window trade of either system whose own lag differs from
its currency's standard cycle is listed, so a converted trade with a shifted
settle date shows even when both systems agree on it.

Both the lag counts and the cycle choice are grouped aggregates with partial
aggregation, so a currency holding most trades is still reduced by many
tasks; the resulting one-row-per-currency table is joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.config import ReconConfig, STANDARD
from tieout.functions.calendar import business_days_between
from tieout.operators.window import window_filter


def _lags(df: DataFrame, system: str, id_col: str) -> DataFrame:
    return df.where(F.col("settle_date").isNotNull()).select(
        F.lit(system).alias("system"), F.col(id_col).alias("trade_id"), "currency", "trade_date", "settle_date",
        business_days_between(F.col("trade_date"), F.col("settle_date")).alias("settle_lag_days"),
    )


def standard_cycles(src_lags: DataFrame) -> DataFrame:
    """``(currency, standard_lag_days)``: the most common lag per currency."""
    counts = src_lags.groupBy("currency", "settle_lag_days").agg(F.count(F.lit(1)).alias("_n"))
    best = counts.groupBy("currency").agg(F.max(F.struct("_n", (-F.col("settle_lag_days")).alias("_neg"))).alias("_b"))
    return best.select("currency", (-F.col("_b._neg")).alias("standard_lag_days"))


def settlement_cycle_check(src: DataFrame, tgt: DataFrame, cfg: ReconConfig = STANDARD) -> DataFrame:
    """Trades whose settle date is off their currency's standard cycle.

    Columns: system (SOURCE or TARGET), trade_id, currency, trade_date,
    settle_date, settle_lag_days (business days), standard_lag_days (NULL
    when no source trade has that currency).  One row per distinct trade
    content; target copies count once.
    """
    s = _lags(window_filter(src, cfg), "SOURCE", "source_trade_id")
    t = _lags(window_filter(tgt, cfg), "TARGET", "target_trade_id")
    cycles = standard_cycles(s).withColumnRenamed("currency", "_cur")
    both = s.unionByName(t)
    j = both.join(cycles, F.col("currency").eqNullSafe(F.col("_cur")), "left").drop("_cur")
    off = j.where(~F.col("settle_lag_days").eqNullSafe(F.col("standard_lag_days")))
    return off.select("system", "trade_id", "currency", "trade_date", "settle_date", "settle_lag_days",
                      "standard_lag_days").distinct()

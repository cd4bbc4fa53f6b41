"""Trade value behind unresolved breaks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions.text import norm_status
from tieout.operators.population import dedupe_replays
from tieout.plans.lifecycle import clean_events, latest_event, valid_waivers
from tieout.plans.register import latest_rows


def unresolved_breaks(register: DataFrame, taxonomy: DataFrame, events: DataFrame, waivers: DataFrame) -> DataFrame:
    """Latest row of each known break that is neither closed nor waived, with severity and owner."""
    current = latest_rows(register).join(taxonomy.select("break_code", "severity", "owner_team"), "break_code")
    last = latest_event(clean_events(events, current)).select("break_id", F.col("_last.status").alias("moved_to"))
    status = F.coalesce("moved_to", norm_status(F.col("status")))
    return (current.join(last, "break_id", "left").where(~status.isin("CLOSED", "WAIVED"))
            .join(valid_waivers(waivers).select("break_id").distinct(), "break_id", "left_anti"))


def open_break_exposure(register: DataFrame, taxonomy: DataFrame, events: DataFrame, waivers: DataFrame,
                        src: DataFrame, tgt: DataFrame) -> DataFrame:
    """Breaks, trades and gross value at risk per severity, owner team and currency.

    A break's trade is its current source trade, else its target trade.  Each
    trade counts once per row of the result, however many breaks it has.
    Trades are cut down to those with breaks before replays are resolved.
    """
    breaks = unresolved_breaks(register, taxonomy, events, waivers)

    def trades(rows: DataFrame, key: str, prefix: str) -> DataFrame:
        return rows.select(F.col(key).alias(prefix + "id"), F.col("currency").alias(prefix + "currency"),
                           F.col("gross_amount").alias(prefix + "gross"))

    held = lambda rows, key: rows.join(breaks.select(key).distinct(), key, "left_semi")
    s = trades(dedupe_replays(held(src, "source_trade_id")), "source_trade_id", "s_")
    t = trades(held(tgt, "target_trade_id").dropDuplicates(["target_trade_id"]), "target_trade_id", "t_")
    own = F.col("s_id").isNotNull()
    valued = (breaks.join(s, F.col("source_trade_id") == F.col("s_id"), "left")
              .join(t, F.col("target_trade_id") == F.col("t_id"), "left")
              .select("severity", "owner_team", own.alias("own"), F.coalesce("s_id", "t_id").alias("trade"),
                      F.when(own, F.col("s_currency")).otherwise(F.col("t_currency")).alias("currency"),
                      F.when(own, F.col("s_gross")).otherwise(F.col("t_gross")).alias("gross")))
    once = valued.groupBy("severity", "owner_team", "currency", "own", "trade").agg(
        F.count("*").alias("breaks"), F.max(F.abs("gross")).alias("gross"))
    return once.groupBy("severity", "owner_team", "currency").agg(
        F.sum("breaks").alias("break_count"), F.count("trade").alias("trade_count"),
        F.coalesce(F.sum("gross"), F.lit(0)).cast("decimal(38,2)").alias("exposure"),
        F.count_if(F.col("trade").isNotNull() & F.col("gross").isNull()).alias("unvalued_trades"))

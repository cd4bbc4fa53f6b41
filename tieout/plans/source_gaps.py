"""Trades that other records name but the source extract never delivered."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _plain(c: str) -> Column:
    """An id without outer spaces, in upper case; NULL if nothing is left."""
    return F.nullif(F.upper(F.trim(F.col(c))), F.lit(""))


def extract_gaps(source: DataFrame, targets: DataFrame, allocations: DataFrame, register: DataFrame,
                 exclusions: DataFrame) -> DataFrame:
    """One row per missing trade, with what names it: target trades, allocations, breaks or an exclusion.

    Ids compare without regard to case and outer spaces.  Each kind of record
    is reduced to one row per named trade before they meet, so delivering
    records again changes nothing and a trade named very often costs little.
    """
    none, no = F.lit(0).cast("long"), F.lit(False)

    def naming(rows: DataFrame, named: str, **figures: Column) -> DataFrame:
        found = rows.select(_plain(named).alias("trade_id"), "*").where("trade_id IS NOT NULL")
        base = {"target_trades": none, "allocations": none, "breaks": none, "excluded": no,
                "first_trade_date": F.lit(None).cast("date")}
        counted = found.groupBy("trade_id").agg(*[c.alias(k) for k, c in figures.items()]) if figures \
            else found.select("trade_id").distinct()
        return counted.select("trade_id", *[F.col(k) if k in figures else c.alias(k) for k, c in base.items()])

    named = [
        naming(targets, "legacy_trade_id", target_trades=F.count_distinct("target_trade_id"), first_trade_date=F.min("trade_date")),
        naming(allocations, "block_trade_id", allocations=F.count_distinct("allocation_id")),
        naming(register, "source_trade_id", breaks=F.count_distinct("break_id")),
        naming(exclusions, "source_trade_id").withColumn("excluded", F.lit(True)),
    ]
    delivered = source.select(_plain("source_trade_id").alias("trade_id")).distinct()
    return reduce(DataFrame.unionByName, named).join(delivered, "trade_id", "left_anti").groupBy("trade_id").agg(
        *[F.sum(c).alias(c) for c in ("target_trades", "allocations", "breaks")],
        F.max("excluded").alias("excluded"), F.min("first_trade_date").alias("first_trade_date"))

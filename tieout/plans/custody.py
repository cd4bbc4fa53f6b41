"""Settlement control: target trades against the settlements that a custodian reports."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CASH_TOLERANCE = Decimal("1.00")


def custodian_settlement(targets: DataFrame, statement: DataFrame, tolerance: Decimal = CASH_TOLERANCE) -> DataFrame:
    """One row per reference among the trades and the statement's lines, with the first status that holds.

    ``statement`` has ``reference`` (a target trade id), ``settle_date``,
    ``quantity`` and ``cash``; several lines may settle one trade.  Trades
    without a settle date or gross amount are left out, and a trade delivered
    again counts once.
    """
    trades = targets.where("settle_date IS NOT NULL AND gross_amount IS NOT NULL").select(
        F.col("target_trade_id").alias("reference"), F.struct(
            F.col("settle_date").alias("due"), F.col("quantity").alias("traded"), F.col("gross_amount").alias("gross")).alias("t"))
    trades = trades.groupBy("reference").agg(F.max("t").alias("t")).select("reference", "t.*")
    settled = statement.groupBy("reference").agg(
        F.sum("quantity").alias("q"), F.sum("cash").alias("c"), F.max("settle_date").alias("last_settled"),
        F.count("*").alias("lines"))
    both = trades.withColumn("known", F.lit(True)).join(settled, "reference", "full")
    quantity, cash = F.coalesce("q", F.lit(0)), F.coalesce("c", F.lit(0))
    status = (F.when(F.col("known").isNull(), "UNKNOWN_REFERENCE").when(F.col("lines").isNull(), "UNSETTLED")
              .when(quantity != F.col("traded"), "MISMATCH_QTY")
              .when(F.abs(cash - F.col("gross")) > F.lit(tolerance), "MISMATCH_CASH")
              .when(F.col("last_settled") > F.col("due"), "LATE").otherwise("SETTLED"))
    return both.select("reference", quantity.cast("decimal(38,6)").alias("settled_quantity"),
                       cash.cast("decimal(38,2)").alias("settled_cash"), "last_settled", status.alias("status"))

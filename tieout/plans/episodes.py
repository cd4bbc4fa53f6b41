"""When breaks were there: unbroken series of runs per break."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions.identity import IDENTITY


def break_episodes(register: DataFrame) -> DataFrame:
    """One row per break identity and unbroken series of run dates on which the register has it.

    Days without any run interrupt nothing.  Run dates are numbered in one
    short list, one entry a day, so that a series is consecutive numbers.  A
    break holds at most one row per run date when its rows are put in order.
    """
    seen = register.select(*IDENTITY, F.to_date("detected_at").alias("day")).distinct()
    days = F.sort_array(F.collect_set(F.to_date("detected_at")))
    runs = register.agg(days.alias("days")).select(F.size("days").alias("last_run"), F.posexplode("days").alias("at", "day"))
    order = Window.partitionBy(*IDENTITY)
    series = seen.join(runs, "day").withColumn("series", F.col("at") - F.row_number().over(order.orderBy("at")))
    found = series.groupBy(*IDENTITY, "series").agg(
        F.min("day").alias("first_run_date"), F.max("day").alias("last_run_date"), F.count("*").alias("run_count"),
        (F.max("at") == F.max("last_run") - 1).alias("still_present"))
    return found.select(*IDENTITY, F.row_number().over(order.orderBy("first_run_date")).alias("episode"),
                        "first_run_date", "last_run_date", "run_count", "still_present")

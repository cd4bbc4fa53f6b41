"""Conversion backlog over time, maintained from streams of both extracts.

State per trade id: the first extract date it was delivered in the window,
and the first extract date a target carrying it arrived.  The backlog on a
date counts ids delivered by then and not yet carried by then; it is derived
from that small per-id state with one cumulative sum over the dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tieout import schemas
from tieout.config import ReconConfig, STANDARD
from tieout.functions.text import is_blank_id
from tieout.streaming.sink import latest_per_key, read_batches, run_to_end, write_batch

ID_STATE = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("first_delivered", T.DateType()),
    T.StructField("first_carried", T.DateType()),
    T.StructField("seen", T.DateType()),
])


def keyed_events(src: DataFrame, tgt: DataFrame, cfg: ReconConfig = STANDARD) -> DataFrame:
    """One stream of (key, delivered date, carried date, seen date).

    Keys are ``S|<trade id>`` for in-window deliveries and carrying targets,
    and ``D|<date>`` recording each extract date seen in either table.
    """
    win = lambda df: df.where(F.col("trade_date").between(F.lit(cfg.start), F.lit(cfg.end)))
    nd = F.lit(None).cast("date")
    s = win(src).select(F.concat(F.lit("S|"), "source_trade_id").alias("key"),
                        F.col("extract_date").alias("d"), nd.alias("c"), nd.alias("seen"))
    t = win(tgt).where(~is_blank_id(F.col("legacy_trade_id"))).select(
        F.concat(F.lit("S|"), "legacy_trade_id").alias("key"), nd.alias("d"), F.col("extract_date").alias("c"),
        nd.alias("seen"))
    ds = src.select(F.concat(F.lit("D|"), F.col("extract_date").cast("string")).alias("key"), nd.alias("d"),
                    nd.alias("c"), F.col("extract_date").alias("seen"))
    dt_ = tgt.select(F.concat(F.lit("D|"), F.col("extract_date").cast("string")).alias("key"), nd.alias("d"),
                     nd.alias("c"), F.col("extract_date").alias("seen"))
    return s.unionByName(t).unionByName(ds).unionByName(dt_)


def id_state_updates(events: DataFrame) -> DataFrame:
    return events.groupBy("key").agg(
        F.min("d").alias("first_delivered"), F.min("c").alias("first_carried"), F.min("seen").alias("seen"))


def backlog_from_state(state: DataFrame) -> DataFrame:
    """Delivered and unmatched counts per extract date from the per-id state."""
    dates = state.where(F.col("key").startswith("D|")).select(F.col("seen").alias("extract_date")).distinct()
    ids = state.where(F.col("key").startswith("S|") & F.col("first_delivered").isNotNull())
    fd, fc = F.col("first_delivered"), F.col("first_carried")
    deltas = ids.select(F.explode(F.array(
        F.struct(fd.alias("on"), F.lit(1).alias("dd"),
                 F.when(fc.isNull() | (fc > fd), 1).otherwise(0).alias("du")),
        F.struct(F.when(fc > fd, fc).alias("on"), F.lit(0).alias("dd"), F.lit(-1).alias("du")),
    )).alias("x")).select("x.*").where(F.col("on").isNotNull())
    per_day = deltas.groupBy("on").agg(F.sum("dd").alias("dd"), F.sum("du").alias("du"))
    steps = dates.join(per_day, dates["extract_date"] == per_day["on"], "full").select(
        F.coalesce("extract_date", "on").alias("d"), F.coalesce("dd", F.lit(0)).alias("dd"),
        F.coalesce("du", F.lit(0)).alias("du"), F.col("extract_date").isNotNull().alias("is_date"))
    w = Window.orderBy("d").rowsBetween(Window.unboundedPreceding, 0)
    run = steps.select("d", "is_date", F.sum("dd").over(w).alias("delivered_sources"),
                       F.sum("du").over(w).alias("unmatched_sources"))
    return run.where("is_date").select(F.col("d").alias("extract_date"),
                                       F.col("delivered_sources").cast("long"), F.col("unmatched_sources").cast("long"))


def run_backlog(spark: SparkSession, source_path: str, target_path: str, state: str,
                max_files_per_trigger: int = 32, cfg: ReconConfig = STANDARD) -> DataFrame:
    src = spark.readStream.schema(schemas.SOURCE_TRADES).option("maxFilesPerTrigger", max_files_per_trigger) \
        .parquet(source_path)
    tgt = spark.readStream.schema(schemas.TARGET_TRADES).option("maxFilesPerTrigger", max_files_per_trigger) \
        .parquet(target_path)
    out = f"{state}/ids"

    def sink(df, batch_id):
        write_batch(df, out, batch_id)

    run_to_end(id_state_updates(keyed_events(src, tgt, cfg)).writeStream.outputMode("update").foreachBatch(sink),
               f"{state}/checkpoint")
    return current_backlog(spark, state)


def current_backlog(spark: SparkSession, state: str) -> DataFrame:
    st = latest_per_key(read_batches(spark, f"{state}/ids", ID_STATE), ["key"]).drop("batch_id")
    return backlog_from_state(st)

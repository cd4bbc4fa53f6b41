"""Dense row numbers without putting all rows, or one large group, into a single task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _numbered(rows: DataFrame, block: str, at: Column, start: int, name: str) -> DataFrame:
    """``start`` + 1 and on over blocks in order; ``at`` is a row's place, from 0, in its block."""
    before = Window.orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(block).agg(F.count(F.lit(1)).alias("_n")).select(
        block, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return rows.join(offsets, block).withColumn(name, (F.lit(start) + F.col("_off") + at + 1).cast("long"))


def assign_ids(staged: DataFrame, start: int, name: str = "break_id") -> DataFrame:
    """Number the rows of a written Parquet table ``start + 1 .. start + n`` densely into ``name``.

    A row's number follows from its file and its place in that file, so it does
    not depend on how Spark splits the files or on how many cores it has.
    ``staged`` must be the whole table as read, without filters.
    """
    rows = staged.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    return _numbered(rows, "_file", F.col("_row"), start, name).drop("_file", "_row", "_off")


def number_partitions(rows: DataFrame, name: str) -> DataFrame:
    """Number the rows of a checkpointed table from 1, partition by partition."""
    rows = rows.withColumn("_part", F.spark_partition_id()).withColumn("_id", F.monotonically_increasing_id())
    at = F.col("_id") - F.shiftleft(F.col("_part").cast("long"), 33)
    return _numbered(rows, "_part", at, 0, name).drop("_part", "_id", "_off")


def ranked(rows: DataFrame, group: list[str], by: str, name: str) -> DataFrame:
    """Place of each row, from 0, in its ``group`` ordered by ``by``; large groups spread over many tasks."""
    numbered = number_partitions(rows.orderBy(*group, by).checkpoint(), "_number")
    first = numbered.groupBy(*group).agg(F.min("_number").alias("_first"))
    return numbered.join(first, group).withColumn(name, F.col("_number") - F.col("_first")).drop("_number", "_first")

"""Data-quality checks that stand in for database constraints.

Each returns the violations as rows; an empty result means the load is clean.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_primary_key(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values that are NULL or held by more than one row, with row counts."""
    counts = df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.where(F.col("key_value").isNull() | (F.col("row_count") > 1)).select(
        F.lit(table_name).alias("table_name"), F.col("key_value").cast("string").alias("key_value"),
        F.col("row_count").cast("long").alias("row_count"),
    )


def check_not_null(df: DataFrame, cols: Sequence[str], table_name: str) -> DataFrame:
    """NULL count of each required column (zero counts included), in one pass."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                 F.col(c).cast("long").alias("null_count"))
        for c in cols
    ])))


def check_foreign_key(register: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Register rows whose code is not in the taxonomy (exact text)."""
    codes = taxonomy.select("break_code").distinct()
    return register.join(codes, "break_code", "left_anti").select("break_id", "break_code")


def check_tables(frames: Mapping[str, DataFrame], keys: Mapping[str, str], required: Mapping[str, Sequence[str]]):
    """Primary-key and not-null violations of several tables, stacked."""
    pk = nn = None
    for name, df in frames.items():
        p = check_primary_key(df, keys[name], name)
        n = check_not_null(df, required[name], name)
        pk = p if pk is None else pk.unionByName(p)
        nn = n if nn is None else nn.unionByName(n)
    return pk, nn

"""Typed access to a folder of input tables (one Parquet dataset per table).

Every read is lazy and carries the declared schema as a projection, so the
optimizer still prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout import schemas
from tieout.sources import store


def conform(df: DataFrame, schema) -> DataFrame:
    """Project ``df`` onto ``schema``: declared order, declared types."""
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if df.schema[f.name].dataType != f.dataType:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


class Tables:
    """The input tables under one root folder, read with declared types.

    ``Tables(spark, root).get("source_trades")`` reads ``root/source_trades.parquet``,
    which may be a plain Parquet table or one that a job published there.
    Tables without a declared schema (shared tables such as ``orders``) are
    read as stored.
    """

    def __init__(self, spark: SparkSession, root: str, suffix: str = ".parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.suffix = suffix

    def path(self, name: str) -> str:
        return f"{self.root}/{name}{self.suffix}"

    def get(self, name: str) -> DataFrame:
        df = store.read(self.spark, self.path(name))
        schema = schemas.DECLARED.get(name)
        return conform(df, schema) if schema is not None else df

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.get(name)

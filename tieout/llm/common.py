"""Helpers shared by the corpus operators."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.session import scratch_folder

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def stage(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Later steps then start from files that any executor can read, so losing an
    executor costs only the tasks it was running.
    """
    path = scratch_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is; NULL as ''."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def words_of(text: str | None) -> list[bytes]:
    """Words of a text: UTF-8, A-Z lower-cased, cut at ASCII white space."""
    return (text or "").encode("utf-8", "replace").lower().split()


def fold_of(doc_id: Column, folds: int = 5) -> Column:
    """A document's fold for held-out tests: CRC-32 of its id as text, modulo ``folds``."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds, F.lit(0))


def strings(values) -> pd.Series:
    """Texts as plain Python objects, which Arrow converts in one piece whatever their size."""
    return pd.Series(values, dtype=object)


def is_frequent(counts: DataFrame, most: int) -> Column:
    """Whether a row of ``counts (word, n)`` is one of about ``most`` with the largest ``n``.

    These are all rows above a level that is read off a small histogram, so no
    list of words is sorted in one place.
    """
    size = F.floor(F.log2("n") * 64)
    total, least = 0, None
    for r in counts.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():
        total += r["count"]
        if total > most:
            break
        least = r["size"]
    return size >= least if least is not None else F.lit(False)

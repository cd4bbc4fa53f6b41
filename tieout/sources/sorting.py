"""Delivered rows sorted into those to store and those held back, with the reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sort_lines(lines: DataFrame, names: list[str], key: str, required: list[str], work: str,
               version: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """``(stored, rejected)`` of ``lines`` as ``csv_extract.read_lines`` gives them.

    ``rejected`` is ``(raw_text, outcome, row_count)``, where ``outcome`` is the
    first that holds: FIELD_COUNT, BAD_VALUE, NULL_REQUIRED (no ``key`` or no
    value in a ``required`` column) or REPEATED_KEY.  Of rows that share a key,
    the one with the greatest ``version`` is stored; without a ``version``, one
    is stored if all are equal and none if they differ.

    Only rows that share a key are compared: they are written to the new folder
    ``work``, where equal lines count as one row.  All others are stored as they are.
    """
    missing = F.exists(F.array(*[F.col(c).isNull() for c in [key, *required]]), lambda x: x)
    outcome = (F.when(F.col("wrong_fields"), "FIELD_COUNT").when(F.size("conform_errors") > 0, "BAD_VALUE")
               .when(missing, "NULL_REQUIRED"))
    lines = lines.select(*names, "raw_text", outcome.alias("outcome"))
    sound = lines.where(F.col("outcome").isNull()).drop("outcome")
    shared = sound.groupBy(key).agg(F.count("*").alias("n")).where("n > 1").select(key)
    sound.join(shared, key, "left_semi").select(*names, "raw_text").write.parquet(work)
    alike = lines.sparkSession.read.parquet(work)
    single = sound.select(*names).join(alike.select(key).distinct(), key, "left_anti").select(*names)

    counted = alike.groupBy(*names, "raw_text").agg(F.count("*").alias("row_count")).withColumn(
        "version", F.struct(*[c for c in names if c != key]) if version is None else version)
    chosen = counted.groupBy(F.col(key).alias("chosen_key")).agg(
        F.max(F.struct("version", "raw_text")).alias("chosen"),
        (F.min("version") == F.max("version")).alias("alike"))
    wins = F.struct("version", "raw_text").eqNullSafe(F.col("chosen"))
    judged = counted.join(chosen, F.col(key) == F.col("chosen_key")).withColumn(
        "wins", wins if version is not None else wins & F.col("alike"))
    repeated = judged.select("raw_text", F.lit("REPEATED_KEY").alias("outcome"),
                             (F.col("row_count") - F.col("wins").cast("long")).alias("row_count")).where("row_count > 0")
    rejected = lines.where(F.col("outcome").isNotNull()).groupBy("raw_text", "outcome").agg(
        F.count("*").alias("row_count"))
    return single.unionByName(judged.where("wins").select(*names)), rejected.unionByName(repeated)

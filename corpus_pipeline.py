"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and works on all that the one before
it kept.  ``docs`` must be a table as read from files: a row is known by its place
there, so ids that repeat or are missing do no harm.  ``sf_dir`` holds the tables ``labels`` and ``benchmark``.  All stages
but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.llm import decontaminate, line_dedup, packing, quality, simhash
from tieout.llm.common import fold_of, stage


PLACE = "_metadata.file_path", "_metadata.row_index"


def _without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``docs`` but for the rows whose places are in the structs of ``rows (row)``."""
    gone = rows.select(F.col("row.file_path").alias("_file"), F.col("row.row_index").alias("_row")).distinct()
    placed = docs.select("*", *[F.col(c).alias(name) for c, name in zip(PLACE, ("_file", "_row"), strict=True)])
    return placed.join(gone, ["_file", "_row"], "left_anti").select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; fold 0 of the labels stays out of its training."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(fold_of(F.col("doc_id")) != 0)
    model = quality.train(docs, labels.select("doc_id", F.col("quality").alias("label")))
    return docs.filter(quality.score(F.col("text"), model) >= quality.KEEP_FROM)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that another document keeps; ``n_chars`` follows the new text."""
    cut = line_dedup.drop_repeated_lines(spark, docs, least=20, min_docs=3)
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cut.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each SimHash group: that with the smallest id, where one without an id counts as smallest."""
    rows = docs.select(F.struct("doc_id", *PLACE).alias("doc_id"), "text")
    groups = simhash.near_duplicates(spark, rows, shingle=3, bits=2)
    return _without(docs, groups.filter(~F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("row")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no benchmark item."""
    rows = docs.select(F.struct(*PLACE).alias("doc_id"), "text")
    leaks = decontaminate.benchmark_overlaps(spark, rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _without(docs, leaks.select(F.col("doc_id").alias("row")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents in sequences of 1024."""
    return packing.pack(docs, packing.default_tokenizer(), capacity=1024)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", cut_repeated_lines),
    ("near duplicates", keep_one_near_duplicate),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each one written and read again before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(spark, apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

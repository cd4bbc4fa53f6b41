"""Named corpus jobs over a folder of input tables: ``job(spark, root) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.llm import (decontaminate, exact_dedup, filter_audit, language_model, licenses, line_dedup, packing,
                        periodic_runs, quality, sharding, simhash, token_counts, warc)
from tieout.llm.common import fold_of
from tieout.session import scratch_folder


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes; equal texts stay together."""
    placed = sharding.balanced_shards(spark, _table(spark, root, "documents"), shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.exact_duplicates(spark, _table(spark, root, "documents"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and group of every document: 3-word shingles, at most 2 differing bits."""
    found = simhash.near_duplicates(spark, _table(spark, root, "documents"), shingle=3, bits=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from labels outside the held-out fold 0."""
    docs = _table(spark, root, "documents")
    labels = _table(spark, root, "labels").filter(fold_of(F.col("doc_id")) != 0)
    model = quality.train(docs, labels.select("doc_id", F.col("quality").alias("label")))
    scored = docs.select("doc_id", (fold_of(F.col("doc_id")) == 0).alias("held_out"),
                         quality.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.KEEP_FROM).cast("int"))


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Log-likelihood of every document, learned from all but the held-out fold 1."""
    return language_model.score_documents(spark, _table(spark, root, "documents"), fold_of(F.col("doc_id")) == 1)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that repeat benchmark items, with a fifth of the words replaced at most."""
    return decontaminate.benchmark_overlaps(spark, _table(spark, root, "documents"), _table(spark, root, "benchmark"))


def page_archive(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write all pages to WARC files under ``folder`` and describe each page from what is read back."""
    folder = folder or scratch_folder(spark, "warc")
    index = warc.write_archives(spark, _table(spark, root, "pages"), folder)
    return warc.read_records(index, folder).select(
        "page_id", "payload_bytes", F.col("digest").alias("payload_digest"), F.col("kind").alias("record_type"),
        "refers_to")


def packed_sequences(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """All documents in sequences of 1024 tokens; ``tokenizer`` defaults to the rank file in TOKENIZER_DIR."""
    pieces = packing.pack(_table(spark, root, "documents"), tokenizer or packing.default_tokenizer(), capacity=1024)
    return pieces.select("doc_id", "start", F.floor(F.octet_length("ids") / 4).alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """The licence that each document is, and those named by its lines."""
    return licenses.find_licenses(spark, _table(spark, root, "documents"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document after lines that 3 or more documents share have gone from all but one."""
    cut = line_dedup.drop_repeated_lines(spark, _table(spark, root, "documents"), least=20, min_docs=3)
    return cut.select("row.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove, alone and together, in every order and for each language."""
    failed = filter_audit.failed_filters(spark, _table(spark, root, "documents"))
    return filter_audit.filter_interactions(failed, _table(spark, root, "labels"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Periodic runs of every text: their number, the longest one, and digests of all runs and of the text without them."""
    found = periodic_runs.periodic_runs(docs)
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("back"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    length, period = -F.col("longest.back"), F.col("longest.period")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", length.alias("length"),
        period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def document_tokens(spark: SparkSession, root: str, tokenizer: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    docs = _table(spark, root, "documents")
    counts = token_counts.token_count(spark, docs, tokenizer or token_counts.default_tokenizer())
    return docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                       counts.alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > limit)

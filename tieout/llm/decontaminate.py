"""Benchmark passages in training documents, found by spaced-seed hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.llm.common import stage

# Word offsets that each seed compares; the word between them may differ.  However
# 3 of 15 words are replaced, one of these two seeds still fits somewhere.
SEEDS = ((0, 1, 2, 4), (0, 2, 3, 4))
# In shorter items these may not fit, but one of the next two always does.
SHORT, SHORT_SEEDS = 11, ((0, 1, 3), (0, 2, 3))
# An item of fewer words is only looked for as a whole line.
LEAST = 5
BROADCAST_SEEDS = 1_000_000


def _words(text: Column) -> Column:
    """Runs of letters and digits in lower case; none for NULL."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _seed(hashes: str, number: int, offsets: tuple[int, ...]) -> Column:
    """The seed's hash at every word where it fits."""
    last = F.size(hashes) - offsets[-1]
    starts = F.when(last > 0, F.sequence(F.lit(0), last - 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(F.lit(number), *[F.get(hashes, i + d) for d in offsets]))


def _seeded(rows: DataFrame, key: str, at: str, seeds: tuple) -> DataFrame:
    """``(key, at, seed)``: the hash of every one of ``seeds`` at every word of ``rows (key, words)``."""
    hashed = rows.select(key, F.transform("words", lambda w: F.xxhash64(w)).alias("h"))
    hashes = F.array(*[_seed("h", n, offsets) for n, offsets in enumerate(seeds)])
    return hashed.select(key, F.explode(hashes).alias("seeds")).select(key, F.posexplode("seeds").alias(at, "seed"))


def _whole_lines(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Lines of ``texts`` that consist of the words of one of ``items`` and no others."""
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    rows = texts.select("doc_id", lines.alias("lines")).select("doc_id", "lines", F.posexplode("lines").alias("line", "text"))
    met = rows.withColumn("asked", _words(F.col("text"))).join(items.withColumnRenamed("words", "asked"), "asked")
    start = F.size(_words(F.array_join(F.slice("lines", F.lit(1), F.col("line")), "\n")))
    return met.select("doc_id", "item_id", start.alias("start"), F.size("asked").alias("n")).groupBy("doc_id", "item_id").agg(
        F.min("start").alias("start"), F.first("n").alias("words"), F.first("n").alias("matched"))


def benchmark_overlaps(spark: SparkSession, docs: DataFrame, benchmark: DataFrame,
                       window: int = 15, share: float = 0.8) -> DataFrame:
    """``(doc_id, item_id, start, words, matched)``: benchmark items that documents repeat.

    An item is found when, with document and item laid side by side, at least
    ``share`` of the words in some ``window`` words of the item are the same (in
    the whole item if it is shorter).  ``start`` is the document's word where
    the best such window begins.  One row per document and item.

    Seeds compare four words and skip others, so a hit survives substitutions.
    Only hits are compared word by word.  Items of fewer than ``LEAST`` words
    would turn up in any text, so they are found only where they are a whole
    line.  NULL and empty texts and items give no rows.  ``doc_id`` may be of any
    type that can be compared.
    """
    items = benchmark.select("item_id", _words(F.col("text")).alias("words")).filter(F.size("words") > 0)
    sizes = items.agg(*[F.coalesce(F.max(c), F.lit(False)) for c in (
        F.size("words") < LEAST, F.size("words").between(LEAST, SHORT - 1))]).first()
    seeds = SEEDS + (SHORT_SEEDS if sizes[1] else ())
    keys = _seeded(items.filter(F.size("words") >= SHORT), "item_id", "item_at", SEEDS)
    if sizes[1]:
        keys = keys.union(_seeded(items.filter(F.size("words").between(LEAST, SHORT - 1)), "item_id", "item_at", seeds))
    keys = stage(spark, keys.distinct(), "benchmark-seeds")
    if keys.count() <= BROADCAST_SEEDS:
        keys = F.broadcast(keys)
    texts = docs.select("doc_id", "text")
    seen = _seeded(texts.select("doc_id", _words(F.col("text")).alias("words")), "doc_id", "doc_at", seeds)
    hits = stage(spark, seen.join(keys, "seed").select(
        F.col("doc_id").alias("hit_doc"), "item_id", (F.col("doc_at") - F.col("item_at")).alias("shift")).distinct(),
        "seed-hits")
    near = (texts.join(hits, F.col("doc_id").eqNullSafe(F.col("hit_doc")))
            .select("doc_id", "item_id", "shift", _words(F.col("text")).alias("words"))
            .join(items.select(F.col("item_id").alias("item"), F.col("words").alias("asked")),
                  F.col("item_id").eqNullSafe(F.col("item"))))
    same = F.transform("asked", lambda w, i: F.when(
        (i + F.col("shift") >= 0) & (F.get("words", i + F.col("shift")) == w), 1).otherwise(0))
    width = F.least(F.lit(window), F.size("same"))
    best = F.array_max(F.transform(F.sequence(F.lit(0), F.size("same") - width), lambda i: F.struct(
        F.aggregate(F.slice("same", i + 1, width), F.lit(0), lambda n, x: n + x).alias("matched"),
        (-i).alias("back"))))
    found = near.withColumn("same", same).select("doc_id", "item_id", "shift", width.alias("words"), best.alias("best"))
    found = found.filter(F.col("best.matched") >= share * F.col("words")).groupBy("doc_id", "item_id").agg(
        F.max(F.struct("best.matched", (F.col("best.back") - F.col("shift")).alias("back"), "words")).alias("top"))
    found = found.select("doc_id", "item_id", (-F.col("top.back")).alias("start"), "top.words", "top.matched")
    return found.union(_whole_lines(texts, items.filter(F.size("words") < LEAST))) if sizes[0] else found

"""Byte-balanced shards of whole groups of equal texts."""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tieout.llm.common import stage

ROW_BYTES = 16
SLOT_CHUNK = 4096


def differencing(sizes: list[int], parts: int) -> list[int]:
    """Part, 0 to ``parts`` - 1, of each size by Karmarkar-Karp differencing.

    Every size starts as a partial partition with one filled part.  The two
    partial partitions of largest spread are merged, the fullest part of one
    with the emptiest of the other, until one is left.
    """
    if not sizes:
        return []
    heap, merged = [], []
    for i, size in enumerate(sizes):
        sums = np.zeros(parts, dtype=np.int64)
        sums[0] = size
        heap.append((-size, i, sums))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, a, x = heapq.heappop(heap)
        _, b, y = heapq.heappop(heap)
        both = x + y[::-1]
        order = np.argsort(-both, kind="stable")
        both = both[order] - both.min()
        heapq.heappush(heap, (-int(both[0]), len(sizes) + len(merged), both))
        merged.append((a, b, order))
    named = {heap[0][1]: np.arange(parts)}
    for i in range(len(merged) - 1, -1, -1):
        a, b, order = merged[i]
        names = np.empty(parts, dtype=np.int64)
        names[order] = named.pop(len(sizes) + i)
        named[a], named[b] = names, names[::-1]
    return [int(named[i][0]) for i in range(len(sizes))]


def balanced_shards(spark: SparkSession, docs: DataFrame, shards: int, detail: int = 64) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)`` for every row of ``docs (doc_id, text)``.

    A row's size is its text's UTF-8 bytes plus ``ROW_BYTES``.  Rows with equal
    texts share a shard (NULL counts as empty), and slots number a shard's rows
    from 0 without gaps.

    Groups holding at least 1/(``shards`` x ``detail``) of all bytes are placed
    one by one; there are at most ``shards`` x ``detail`` of them.  The others
    are dealt by hash into as many bundles.  Differencing then places groups
    and bundles, so its input stays small however large the corpus is.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stage(spark, docs.select(
        "doc_id", (F.octet_length(text) + F.lit(ROW_BYTES).cast("long")).alias("size"),
        F.crc32(text).alias("text_crc32"), F.md5(text).alias("group")), "sizes")
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    bundles = shards * detail
    bundle = F.pmod(F.xxhash64("group"), F.lit(bundles)).cast("string")
    groups = rows.groupBy("group").agg(F.sum("size").alias("size"))
    items = (groups.withColumn("item", F.when(F.col("size") >= total / bundles, F.col("group")).otherwise(bundle))
             .groupBy("item").agg(F.sum("size").alias("size")).orderBy("item").collect())
    placed = spark.createDataFrame(
        list(zip([r["item"] for r in items], differencing([r["size"] for r in items], shards), strict=True)),
        "item string, place int")
    large = F.broadcast(placed.select(F.col("item").alias("group"), F.col("place").alias("own_place")))
    rows = (rows.join(large, "group", "left").withColumn("item", bundle)
            .join(F.broadcast(placed), "item", "left")
            .select("doc_id", "size", "text_crc32", F.coalesce("own_place", "place").alias("shard")))
    return _numbered(rows, 1 + count // (shards * SLOT_CHUNK))


def _numbered(rows: DataFrame, chunks: int) -> DataFrame:
    """Add ``slot``: a gapless number from 0 within each shard, counted chunk by chunk."""
    rows = rows.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(chunks)))
    before = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "chunk").agg(F.count("*").alias("n")).select(
        "shard", "chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "chunk").orderBy("doc_id", "text_crc32")
    return (rows.withColumn("at", F.row_number().over(within) - 1).join(starts, ["shard", "chunk"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("at")).alias("slot")))

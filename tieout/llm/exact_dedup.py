"""Exact duplicates by deterministic naming of text blocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tieout.llm.common import ascii_lower, stage

BLOCK_BYTES = 4096


def _named(spark: SparkSession, parts: DataFrame, value: str) -> DataFrame:
    """Replace column ``value`` by ``name``, an integer that equal values share and different ones don't.

    A name is a 47-bit slot computed from the value, followed by the value's
    rank in sorted order among the different values of that slot.  Nearly all
    slots hold one value, so ranks are worked out and joined only for the rest.
    """
    parts = parts.withColumn("place", F.shiftrightunsigned(F.xxhash64(value), 17))
    values = parts.select("place", value).distinct()
    crowded = stage(spark, values.groupBy("place").count().filter("count > 1").select("place"), "crowded-slots")
    ranks = values.join(crowded, "place", "left_semi").withColumn(
        "rank", F.row_number().over(Window.partitionBy("place").orderBy(value)) - 1)
    ranks = stage(spark, ranks, "ranks")
    rank = F.coalesce("rank", F.lit(0)).cast("long")
    fits = F.assert_true(rank < 65536, "more than 65536 values share a slot")
    return (parts.join(ranks, ["place", value], "left")
            .withColumn("name", F.shiftleft("place", 16).bitwiseOR(F.when(fits.isNull(), rank)))
            .drop("place", "rank", value))


def _blocks(text: Column) -> Column:
    """The UTF-8 bytes of a text in blocks of ``BLOCK_BYTES``; an empty text has one empty block."""
    raw = text.cast("binary")
    last = F.greatest(F.floor((F.octet_length(text) - 1) / BLOCK_BYTES), F.lit(0)).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(raw, i * BLOCK_BYTES + 1, F.lit(BLOCK_BYTES)))


def exact_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row of ``docs (doc_id, text)``.

    Texts are equal when identical after lower-casing A-Z; NULL counts as
    empty.  Of equal texts the row with the largest doc_id is kept, one of them
    if that id repeats; a NULL doc_id counts as smallest.

    Every text is cut into fixed-size blocks, each block gets an integer name,
    and adjacent names are paired and named again until one name is left.
    Texts are equal exactly when their block counts and last names are.
    """
    text = docs.select("doc_id", ascii_lower(F.col("text")).alias("text")).withColumn(
        "row", F.monotonically_increasing_id())
    cut = text.select("row", "doc_id", F.sha2("text", 256).alias("text_sha256"), _blocks(F.col("text")).alias("parts"))
    cut = cut.select("row", F.size("parts").alias("blocks"), F.posexplode("parts").alias("at", "block"),
                     "doc_id", "text_sha256")
    first = F.col("at") == 0
    names = stage(spark, _named(spark, cut, "block").select(
        "row", "blocks", "at", "name", F.when(first, F.col("doc_id")).alias("doc_id"),
        F.when(first, F.col("text_sha256")).alias("text_sha256")), "block-names")
    rows = names.filter("at = 0").select("row", "doc_id", "text_sha256")
    whole = names.filter("blocks = 1").select("row", "blocks", "name")
    left = names.filter("blocks > 1").select("row", "blocks", "at", "name")
    longest, width = names.agg(F.max("blocks")).first()[0] or 1, 1
    while width < longest:
        width *= 2
        side = F.col("at") % 2
        pairs = left.groupBy("row", "blocks", F.floor(F.col("at") / 2).alias("at")).agg(F.struct(
            F.max(F.when(side == 0, F.col("name"))).alias("a"), F.max(F.when(side == 1, F.col("name"))).alias("b"),
        ).alias("pair"))
        pairs = stage(spark, _named(spark, pairs, "pair"), "pair-names")
        whole = whole.union(pairs.filter(F.col("blocks") <= width).select("row", "blocks", "name"))
        left = pairs.filter(F.col("blocks") > width).select("row", "blocks", "at", "name")
    known = rows.join(whole, "row")
    # Only groups of copies are joined back.  From a written table, Spark can split the rows of a large group.
    groups = stage(spark, known.groupBy("blocks", "name").agg(
        F.max(F.struct("doc_id", "row")).alias("best"), F.count("*").alias("group_size")).filter("group_size > 1"),
        "copies")
    return known.join(groups, ["blocks", "name"], "left").select(
        "doc_id", F.coalesce("best.doc_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("row") == F.col("best.row"), F.lit(True)).alias("kept"), "text_sha256")

"""Near-duplicate groups by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.llm.common import stage, words_of
from tieout.operators.components import connected_components

BLOCK = 1 << 16


def fingerprint_of(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of a text's word shingles as a signed integer; 0 for a text without words.

    A bit is set when more than half of the shingles' XXH64 hashes (seed 42)
    have it.  A text shorter than a shingle counts as one.
    """
    words = words_of(text)
    if not words:
        return 0
    if len(words) < shingle:
        words, shingle = [b" ".join(words)], 1
    parts = zip(*(words[i:] for i in range(shingle)), strict=False)
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(p), 42) for p in parts), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), BLOCK):
        bits = np.unpackbits(hashes[i:i + BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """``fingerprint_of`` as a column."""

    @F.pandas_udf("long")
    def marked(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint_of(t, shingle) for t in texts], dtype="int64")

    return marked(text)


def _cells(prints: DataFrame, bits: int) -> DataFrame:
    """Grid cells ``(plane, cell)`` of each fingerprint, from its ones per 2-bit segment.

    ``counts`` holds the 32 segment counts, two bits each.  The segments form
    ``bits`` + 3 parts; each choice of three parts spans a plane of the grid, and
    a fingerprint's cell there is its counts in those parts.
    """
    even = 0x5555555555555555
    halves = prints.selectExpr("*", f"f & {even}L AS low", f"shiftrightunsigned(f, 1) & {even}L AS high")
    counts = halves.selectExpr("f", "id", "shiftleft(low & high, 1) | (low ^ high) AS counts")
    edges = [32 * i // (bits + 3) for i in range(bits + 4)]
    parts = [(1 << 2 * hi) - (1 << 2 * lo) for lo, hi in pairwise(edges)]
    masks = np.array([sum(chosen) for chosen in combinations(parts, 3)], dtype=np.uint64).view(np.int64)
    cells = F.array(*(F.col("counts").bitwiseAND(F.lit(int(m))) for m in masks))
    return counts.select("f", "id", F.posexplode(cells).alias("plane", "cell"))


def close_pairs(prints: DataFrame, bits: int = 2) -> DataFrame:
    """Pairs ``(a, b)`` of ids in ``prints (id, f)`` whose fingerprints differ in 1 to ``bits`` bits.

    The Manhattan distance of two count vectors never exceeds the number of
    differing bits.  Within ``bits`` steps at most ``bits`` parts of the vectors
    differ, so at least three parts agree and the two fingerprints share a cell;
    those that do are compared bit by bit.  Unrelated fingerprints share one of
    the ten cells for two bits about once in 13 million pairs.
    """
    if not 0 <= bits <= 3:
        raise ValueError("the grid reaches fingerprints up to 3 bits apart")
    one = _cells(prints, bits)
    two = one.select(F.col("f").alias("g"), F.col("id").alias("other"), "plane", "cell")
    met = one.join(two, ["plane", "cell"]).filter(
        (F.col("f") < F.col("g")) & (F.bit_count(F.col("f").bitwiseXOR(F.col("g"))) <= bits))
    return met.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle: int = 3, bits: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Documents link when their fingerprints differ in at most ``bits`` bits; a
    component is everything reachable and is named by its smallest doc_id, which
    may be of any type that can be ordered.  Equal fingerprints are one node, so
    a large group of copies costs one row, and rows that share a doc_id but not
    their text stay apart.  NULL and empty texts have fingerprint 0.  The
    component of rows that all lack a doc_id is NULL.
    """
    marked = stage(spark, docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("f")), "fingerprints")
    nodes = stage(spark, marked.groupBy("f").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    found = connected_components(spark, close_pairs(nodes.select("f", F.col("f").alias("id")), bits))
    grouped = nodes.join(found, nodes.f == found.node, "left").select("f", "id", F.coalesce("component", "f").alias("group"))
    names = grouped.groupBy("group").agg(F.min("id").alias("component_id"))
    named = grouped.join(names, "group").select("f", "component_id")
    return marked.join(named, "f").select("doc_id", F.col("f").alias("fingerprint"), "component_id")

"""Lines that many documents repeat, found with Bloom filters and confirmed exactly."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.llm.common import stage, strings

SPACE = " \t\n\r\x0b\x0c"
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], dtype=np.uint64)
SEGMENTS = 64


def line_keys(text: str | None, least: int) -> list[bytes | None]:
    """Per line, its key: outer white space cut, A-Z lower-cased; None if under ``least`` characters."""
    cut = (line.strip(SPACE) for line in (text or "").split("\n"))
    return [line.encode("utf-8", "replace").lower() if len(line) >= least else None for line in cut]


def _bits(keys: list[bytes], log_bits: int) -> np.ndarray:
    """Filter positions of each key, one row per key."""
    hashes = np.fromiter((xxhash.xxh64_intdigest(k) for k in keys), dtype=np.uint64, count=len(keys))
    return (hashes[:, None] * MULTIPLIERS) >> np.uint64(64 - log_bits)


def _repeat_filter(docs: DataFrame, log_bits: int, least: int) -> bytes:
    """The twice-seen filter over the distinct keys of every document, as packed bits.

    Tasks send the positions that their documents set.  Each segment of the
    filter is filled in one place, with one bit array for positions seen and
    one for those seen again.
    """
    share = (1 << log_bits) // SEGMENTS

    def positions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            keys = [k for t in b.text for k in set(line_keys(t, least)) - {None}]
            at, times = np.unique(_bits(keys, log_bits), return_counts=True)
            for part, lo, hi in zip(range(SEGMENTS), *(np.searchsorted(at, np.arange(SEGMENTS, dtype=np.uint64) * np.uint64(share) + np.uint64(d)) for d in (0, share)), strict=True):
                if lo < hi:
                    within = (at[lo:hi] - np.uint64(part * share)).astype("<u4")
                    yield pd.DataFrame({"part": [part], "once": [within.tobytes()],
                                        "more": [within[times[lo:hi] > 1].tobytes()]})

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, again = {}, {}
        for b in batches:
            for part, once, more in zip(b.part, b.once, b.more, strict=True):
                if part not in seen:
                    seen[part], again[part] = np.zeros(share, dtype=bool), np.zeros(share, dtype=bool)
                at = np.frombuffer(once, dtype="<u4")
                again[part][at[seen[part][at]]] = True
                again[part][np.frombuffer(more, dtype="<u4")] = True
                seen[part][at] = True
        for part, bits in again.items():
            yield pd.DataFrame({"part": [part], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    rows = (docs.select("text").mapInPandas(positions, "part int, once binary, more binary")
            .repartition(SEGMENTS, "part").mapInPandas(fill, "part int, bits binary").collect())
    whole = bytearray((1 << log_bits) // 8)
    for r in rows:
        whole[r["part"] * share // 8:(r["part"] + 1) * share // 8] = r["bits"]
    return bytes(whole)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, least: int = 20, min_docs: int = 3,
                        bits_per_line: int = 8, max_log_bits: int = 28) -> DataFrame:
    """``(row, text, n_lines, n_dropped)``: every input row and its text without repeated lines.

    A line whose key has at least ``least`` characters and stands in
    ``min_docs`` documents or more goes from all of them but the one with the
    largest doc_id.  NULL and empty texts are one empty line.  Rows with one
    doc_id count as one document, and so do those without.

    The filters grow with the number of lines up to 2**``max_log_bits`` bits.
    Past that more lines are suspected in vain, but every suspect is counted
    exactly, so the result does not depend on the filters' size.
    """
    lines = docs.agg(F.sum(F.regexp_count("text", F.lit("\n")) + 1)).first()[0] or 1
    log_bits = min(max_log_bits, max(16, int(lines * bits_per_line).bit_length()))
    known = spark.sparkContext.broadcast(_repeat_filter(docs, log_bits, least))

    def suspects(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        again = np.frombuffer(known.value, dtype=np.uint8)
        for b in batches:
            owners, keys = [], []
            for i, text in enumerate(b.text):
                own = set(line_keys(text, least)) - {None}
                owners += [i] * len(own)
                keys += own
            at = _bits(keys, log_bits)
            hit = np.flatnonzero(((again[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1).all(axis=1))
            yield pd.DataFrame({"doc_id": b.doc_id.iloc[[owners[i] for i in hit]].to_numpy(),
                                "key": [sha256(keys[i]).digest() for i in hit]})

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def rewrite(text: pd.Series, drop: pd.Series) -> pd.DataFrame:
        out = []
        for t, gone in zip(text, drop, strict=True):
            kept = lines = (t or "").split("\n")
            if gone is not None:
                gone = set(gone)
                kept = [x for x, k in zip(lines, line_keys(t, least), strict=True)
                        if k is None or sha256(k).digest() not in gone]
            out.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
        texts, counts, dropped = zip(*out, strict=True) if out else ((), (), ())
        return pd.DataFrame({"text": strings(texts), "n_lines": pd.Series(counts, dtype="int64"),
                             "n_dropped": pd.Series(dropped, dtype="int64")})

    found = docs.select("doc_id", "text").mapInPandas(suspects, "doc_id long, key binary").distinct()
    found = stage(spark, found, "suspected-lines")
    repeated = found.groupBy("key").agg(F.count("*").alias("n"), F.max("doc_id").alias("keep")).filter(
        F.col("n") >= min_docs)
    # From a written table, Spark can split the documents of a very common line.
    repeated = stage(spark, repeated, "repeated-lines")
    drops = (found.join(repeated, "key").filter(~F.col("doc_id").eqNullSafe(F.col("keep")))
             .groupBy(F.col("doc_id").alias("drop_from")).agg(F.collect_list("key").alias("drop")))
    return (docs.select(F.struct("*").alias("row"))
            .join(drops, F.col("row.doc_id").eqNullSafe(F.col("drop_from")), "left")
            .select("row", rewrite("row.text", "drop").alias("cut")).select("row", "cut.*"))

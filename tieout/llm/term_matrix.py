"""Sparse document-term matrix of a corpus, with one dictionary for all its words."""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from tieout.llm.common import is_frequent, stage
from tieout.operators.numbering import assign_ids

FLUSH = 500_000


def build_dictionary(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``(word, n, term)``: every distinct word of ``docs.text``, how often it occurs, and its number from 0.

    Words are cut at ASCII white space and compare exactly.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        table = lambda: pa.RecordBatch.from_arrays(
            [pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["word", "n"])
        for b in batches:
            for text in b.column(0):
                found.update(text.as_py().split())
            if len(found) > FLUSH:
                yield table()
                found.clear()
        yield table()

    words = docs.select(F.coalesce("text", F.lit("")).cast("binary")).mapInArrow(count, "word binary, n long")
    return assign_ids(stage(spark, words.groupBy("word").agg(F.sum("n").alias("n")), "dictionary"), -1, "term")


def _shards(spark: SparkSession, docs: DataFrame, numbers: DataFrame, known: int, whole: bool) -> DataFrame:
    """``docs`` without ``text``, each batch of texts turned into compressed sparse rows over the ``known`` top words.

    With ``whole`` a document keeps its row as the lists ``terms`` and
    ``counts``; otherwise the row's sum and number of entries are taken at once,
    as ``n_words`` and ``n_distinct``.  ``rare`` and ``rare_counts`` list its
    other words.
    """
    frequent = numbers.filter(is_frequent(numbers, known)).select("word", "term")
    sent = spark.sparkContext.broadcast({bytes(r["word"]): r["term"] for r in frequent.collect()})
    kept = [c for c in docs.columns if c != "text"]
    many = ArrayType(LongType())
    results = [("terms", many), ("counts", many)] if whole else [("n_words", LongType()), ("n_distinct", LongType())]
    results += [("rare", ArrayType(BinaryType())), ("rare_counts", many)]
    shape = StructType([StructField("row", LongType()), *docs.select(*kept).schema.fields,
                        *[StructField(*r) for r in results]])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, row = sent.value, TaskContext.get().partitionId() << 33
        for b in batches:
            terms, counts, ends, rare, rare_counts, rare_ends = array("q"), array("q"), [0], [], array("q"), [0]
            for text in b.column(b.num_columns - 1):
                for word, n in Counter(text.as_py().split()).items():
                    term = number.get(word)
                    if term is None:
                        rare.append(word)
                        rare_counts.append(n)
                    else:
                        terms.append(term)
                        counts.append(n)
                ends.append(len(terms))
                rare_ends.append(len(rare))
            csr = lambda at, values: pa.ListArray.from_arrays(pa.array(at, pa.int32()), values)
            numbered = lambda values: pa.array(np.frombuffer(values, dtype=np.int64))
            if whole:
                own = [csr(ends, numbered(terms)), csr(ends, numbered(counts))]
            else:
                before = np.concatenate([[0], np.cumsum(np.frombuffer(counts, dtype=np.int64))])
                own = [pa.array(np.diff(before[ends])), pa.array(np.diff(ends))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(row, row + len(b)), pa.int64()), *b.columns[:-1], *own,
                 csr(rare_ends, pa.array(rare, pa.binary())), csr(rare_ends, numbered(rare_counts))], shape.names)
            row += len(b)

    texts = docs.select(*kept, F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return stage(spark, texts.mapInArrow(build, shape), "term-matrix")


def _rare_entries(shards: DataFrame, numbers: DataFrame) -> DataFrame:
    """``(row, term, n)`` of all words outside the shards' own columns, numbered by a join."""
    entries = shards.filter(F.size("rare") > 0).select("row", F.explode(F.arrays_zip("rare", "rare_counts")).alias("entry"))
    entries = entries.select("row", F.col("entry.rare").alias("word"), F.col("entry.rare_counts").alias("times"))
    return entries.join(numbers.select("word", "term"), "word").select("row", "term", F.col("times").alias("n"))


def term_matrix(spark: SparkSession, docs: DataFrame, known: int = 1 << 18) -> tuple[DataFrame, DataFrame]:
    """The document-term matrix of ``docs`` in two blocks of columns.

    The first block has the ``known`` most frequent words and is built where the
    texts are, as compressed sparse rows: ``row``, every column of ``docs`` but
    ``text``, and the lists ``terms`` and ``counts``.  It has one row per
    document, so Parquet and Arrow keep a batch of it as offsets and values.
    The second block has the entries of all other words, ``(row, term, n)``,
    numbered by a join.  Such words are rare, so none makes a hot key.
    """
    numbers = build_dictionary(spark, docs)
    shards = _shards(spark, docs, numbers, known, whole=True)
    return shards.drop("rare", "rare_counts"), _rare_entries(shards, numbers)


def word_counts(spark: SparkSession, docs: DataFrame, known: int = 1 << 18) -> DataFrame:
    """``docs`` without ``text``, with ``n_words`` and ``n_distinct`` of each document.

    These are the sum and the number of nonzero entries of its row in the
    document-term matrix.  Both add up over the two blocks of columns, so the
    first block is summed as it is built and never written.
    """
    numbers = build_dictionary(spark, docs)
    shards = _shards(spark, docs, numbers, known, whole=False)
    rest = _rare_entries(shards, numbers).groupBy("row").agg(F.sum("n").alias("_n"), F.count("term").alias("_v"))
    both = lambda own, more: F.col(own) + F.coalesce(more, F.lit(0))
    return (shards.drop("rare", "rare_counts").join(rest, "row", "left")
            .withColumns({"n_words": both("n_words", "_n"), "n_distinct": both("n_distinct", "_v")}).drop("row", "_n", "_v"))

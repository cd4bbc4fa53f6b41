"""How text filters interact: what each one removes in every order they could be applied in."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.llm.common import stage
from tieout.llm.term_matrix import word_counts

FILTERS = "ABCDE"


def failed_filters(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``(doc_id, part, fails)``: the letters of all filters that each row of ``docs (doc_id, text, lang)`` fails.

    * A: under 100 words.
    * B: under 80 distinct words in a hundred.
    * C: over a tenth of the characters are capitals A-Z.
    * D: one of the characters ``# $ % & * |`` occurs.
    * E: a row with a smaller doc_id has the same text.

    ``part`` is the language, '' for NULL.  NULL texts are empty.  Rows that
    share both doc_id and text are one document to E, and rows without a doc_id
    neither fail it nor make others fail it.
    """
    text = F.coalesce("text", F.lit(""))
    capitals = F.regexp_count(text, F.lit("[A-Z]"))
    marked = docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("same"),
        (100 * capitals > 10 * F.length(text)).alias("c"), text.rlike(r"[#$%&*|]").alias("d"), text.alias("text"))
    rows = stage(spark, word_counts(spark, marked), "filter-flags")
    first = rows.groupBy("same").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    rows = rows.join(first, ["same", "doc_id"], "left")
    failing = {
        "A": F.col("n_words") < 100, "B": 100 * F.col("n_distinct") < 80 * F.col("n_words"), "C": F.col("c"),
        "D": F.col("d"), "E": F.col("doc_id").isNotNull() & F.col("first").isNull(),
    }
    return rows.select("doc_id", "part", F.concat(*[F.when(failing[f], f).otherwise("") for f in FILTERS]).alias("fails"))


def filter_interactions(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter does at every place in every order, for each part of the corpus.

    ``failed`` comes from ``failed_filters``; ``labels (doc_id, quality, toxic)``
    may cover some documents only and name one more than once.  One row per
    ``part``, ``filter_order`` and ``step``, with counts of documents: ``kept``
    after the step; ``removed`` by it; ``redundant``, failing its filter but gone
    before; ``unique_fails``, failing this filter only; ``good_lost`` and
    ``toxic_lost``, removed here with that label.  ``shapley`` sums what the
    filter removes over all orders.

    Documents are first counted by part, failed filters and labels.  Only these
    few counts are spread over the orders.
    """
    marks = labels.groupBy("doc_id").agg(*[F.max(F.col(c) == 1).alias(c) for c in ("quality", "toxic")])
    counts = failed.join(marks, "doc_id", "left").groupBy(
        "part", "fails", F.coalesce("quality", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic")
    ).agg(F.count("*").alias("n"))
    orders = F.array(*[F.lit("".join(p)) for p in permutations(FILTERS)])
    steps = counts.withColumn("filter_order", F.explode(orders)).withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
    before = F.substring("filter_order", F.lit(1), F.col("step") - 1)
    own = F.substring("filter_order", F.col("step"), F.lit(1))
    fails, gone = F.contains("fails", own), F.call_function("translate", before, F.col("fails"), F.lit("")) != before
    count = lambda which: F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0))
    # A document that fails k filters is removed by each of them in one of k orders.
    share = (F.lit(len(list(permutations(FILTERS)))) / F.greatest(F.length("fails"), F.lit(1))).cast("long")
    return steps.groupBy("part", "filter_order", "step").agg(
        count(~fails & ~gone).alias("kept"), count(fails & ~gone).alias("removed"), count(fails & gone).alias("redundant"),
        count(F.col("fails") == own).alias("unique_fails"), count(fails & ~gone & F.col("good")).alias("good_lost"),
        count(fails & ~gone & F.col("toxic")).alias("toxic_lost"),
        F.coalesce(F.sum(F.when(fails, F.col("n") * share)), F.lit(0)).alias("shapley"))

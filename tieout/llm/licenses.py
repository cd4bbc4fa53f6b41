"""Licences in documents, by the digest of their canonical text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.llm.common import stage
from tieout.llm.license_texts import SPELLINGS, TEXTS


# Lines that name who holds the copyright.  In licence sentences, which may be cut
# anywhere, other words follow "copyright".
HOLDER = (r"^c \d{4}\b|^(c )?(copyright )+(c\b|\d|by )|^all rights reserved$|^(c )?copyright (?!(notices?|holders?|laws?|"
          r"licenses?|statements?|interests?|infringement|protection|permission|treaty|terms|doctrines|and|or|in|on|to|is|"
          r"of|as|for|it|this|that|with|the (software|library|program|work)|disclaimers?|resulting|material|status|"
          r"related|lines?|also|like|those|are|rights?|ownership|patent|trademark|if|under|may|can|does|a)\b)\S")
LONGEST_HOLDER = 200


def _canonical_lines(text: Column) -> Column:
    """Lines in lower case, one blank for other than letters and digits, one spelling; no copyright or empty lines."""
    plain = F.replace(F.lower(F.coalesce(text, F.lit(""))), F.lit("©"), F.lit(" copyright c "))
    plain = F.regexp_replace(plain, r"[^\p{L}\p{N}\n]+", " ")
    for other, usual in SPELLINGS:
        plain = F.replace(plain, F.lit(other), F.lit(usual))
    lines = F.transform(F.split(plain, "\n"), lambda x: F.trim(x))
    return F.filter(lines, lambda x: (x != "") & ~(x.rlike(HOLDER) & (F.length(x) <= LONGEST_HOLDER)))


def _digests(lines: Column) -> Column:
    """Digests to look up: of the whole text first, then of each line."""
    return F.transform(F.concat(F.array(F.array_join(lines, " ")), lines), lambda x: F.unhex(F.sha2(x, 256)))


def find_licenses(spark: SparkSession, docs: DataFrame, known: list[tuple[str, str]] | None = None) -> DataFrame:
    """``(doc_id, text_digest, license, notices)`` for every row of ``docs (doc_id, text)``.

    ``license`` names the licence whose canonical text is the whole document,
    else NULL.  ``notices`` lists, in order of name, the licences whose text
    fills a line of it.  Canonical means: case, punctuation, white space,
    copyright lines and equivalent spellings make no difference.  NULL and
    empty texts have neither.  ``known`` are pairs of name and text, a short
    list that the caller writes down; it defaults to ``license_texts.TEXTS``.
    """
    texts = spark.createDataFrame(TEXTS if known is None else known, "license string, text string")
    digests = texts.select("license", F.element_at(_digests(_canonical_lines(F.col("text"))), 1).alias("digest"))
    digests = F.broadcast(digests.filter(F.col("digest") != F.unhex(F.sha2(F.lit(""), 256)))
                          .groupBy("digest").agg(F.min("license").alias("license")))
    rows = stage(spark, docs.select("doc_id", _digests(_canonical_lines(F.col("text"))).alias("digests")).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "digests"), "text-digests")
    hits = rows.select("row", F.posexplode("digests").alias("at", "digest")).join(digests, "digest")
    found = hits.groupBy("row").agg(
        F.min(F.when(F.col("at") == 0, F.col("license"))).alias("license"),
        F.array_sort(F.collect_set(F.when(F.col("at") > 0, F.col("license")))).alias("notices"))
    return rows.select("row", "doc_id", F.element_at("digests", 1).alias("text_digest")).join(found, "row", "left").select(
        "doc_id", F.lower(F.hex("text_digest")).alias("text_digest"), "license",
        F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))

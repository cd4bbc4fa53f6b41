"""Delimited-text trade extracts: declared-schema load, and the matching writer.

Conventions: a header row, NULL written as ``\\N``, the empty string as a
quoted empty field, decimals at their declared scale, dates yyyy-MM-dd and
timestamps to the microsecond.  Loading never infers types; lines that do not
fit the declared columns and types are returned apart with their text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tieout.sources.conform import conform_types

CSV_OPTIONS = {
    "header": "true",
    "nullValue": "\\N",
    "quote": '"',
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
CSV_TEXT = {k: CSV_OPTIONS[k] for k in ("nullValue", "quote", "escape")}
MALFORMED = "_malformed"


def read_lines(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = False) -> DataFrame:
    """Every line of an extract: typed columns of ``schema``, then ``raw_text``, ``wrong_fields``, ``conform_errors``.

    Fields are read as text under the header's names, in whatever order it has
    them, and then conformed to the declared types (no inference).
    ``wrong_fields`` marks a line with too few or too many fields, and
    ``conform_errors`` lists columns whose value does not convert.  A header
    that lacks a column or names another one fails the load.

    ``multi_line`` accepts line breaks inside quoted fields; each file is then
    read by one task, so use it only for extracts that have them.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", str(multi_line).lower())
    header = reader.csv(path).columns
    if sorted(header) != sorted(schema.names):
        raise ValueError(f"header of {path} has the columns {header}, not {schema.names}")
    text = T.StructType([T.StructField(name, T.StringType(), True) for name in header])
    # Without pruning, Spark parses all fields of a line and notices a wrong number of them in every query.
    raw = (
        reader.option("mode", "PERMISSIVE").option("enforceSchema", "false").option("columnPruning", "false")
        .option("columnNameOfCorruptRecord", MALFORMED).schema(text.add(MALFORMED, T.StringType())).csv(path)
    )
    line = F.coalesce(MALFORMED, F.to_csv(F.struct(*header), CSV_TEXT))
    return conform_types(raw.withColumn("raw_text", line).withColumn("wrong_fields", F.col(MALFORMED).isNotNull()),
                         schema, keep=["raw_text", "wrong_fields"])


def csv_extract_load(spark: SparkSession, path: str, schema: T.StructType,
                     multi_line: bool = False) -> tuple[DataFrame, DataFrame]:
    """Load an extract with ``schema``; returns (typed rows, lines that failed).

    A line with too few or too many fields, or with a value that does not
    convert, goes to the second frame: ``raw_text`` is the line,
    ``conform_errors`` the failing columns (none when the number of fields is
    wrong).
    """
    lines = read_lines(spark, path, schema, multi_line)
    failed = F.col("wrong_fields") | (F.size("conform_errors") > 0)
    errors = F.when(F.col("wrong_fields"), F.array().cast("array<string>")).otherwise(F.col("conform_errors"))
    return lines.where(~failed).select(schema.names), lines.where(failed).select("raw_text", errors.alias("conform_errors"))


def write_csv_extract(df: DataFrame, path: str) -> None:
    """Write ``df`` as an extract in the conventions ``csv_extract_load`` reads."""
    (df.write.mode("overwrite").options(**CSV_OPTIONS).option("quoteAll", "false")
     .option("escapeQuotes", "true").csv(path))

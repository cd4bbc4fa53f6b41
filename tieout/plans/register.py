"""The exception register: ids, stamping, replace/append sinks, merges.

Breaks are written to a work folder first and numbered by their place in those
files, so a lost executor recomputes the same ids.  The register is published
as a whole: until a write is complete, readers see the register before it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout import schemas
from tieout.functions.identity import IDENTITY
from tieout.operators.numbering import assign_ids
from tieout.sources import store
from tieout.sources.tables import conform

REGISTER_COLS = [f.name for f in schemas.RECON_BREAKS.fields]


def stamp(breaks: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Register columns: object type TRADE, status OPEN, one detection time."""
    return breaks.select(
        "break_id", "break_code", F.lit("TRADE").alias("object_type"), "source_trade_id", "target_trade_id",
        F.lit(run_ts).cast("timestamp_ntz").alias("detected_at"), F.lit("OPEN").alias("status"), "details",
    )


def read_register(spark: SparkSession, path: str) -> DataFrame:
    return conform(store.read(spark, path), schemas.RECON_BREAKS)


def write_and_read(spark: SparkSession, df: DataFrame, work: str, name: str) -> DataFrame:
    path = f"{work}/{name}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def replace_register(spark: SparkSession, breaks: DataFrame, register_path: str,
                     run_ts: dt.datetime, work: str) -> DataFrame:
    """Replace the register with this run's breaks, ids from 1, also when empty."""
    staged = write_and_read(spark, breaks, work, "breaks")
    store.publish(spark, stamp(assign_ids(staged, 0), run_ts), register_path)
    return read_register(spark, register_path)


def max_break_id(register: DataFrame) -> int:
    """Largest stored break id, 0 for an empty register (one scalar)."""
    v = register.agg(F.max("break_id")).first()[0]
    return int(v or 0)


def append_register(spark: SparkSession, breaks: DataFrame, register_path: str,
                    run_ts: dt.datetime, work: str) -> DataFrame:
    """Append this run's breaks with ids after the stored maximum; returns them.

    Earlier rows are never rewritten and nothing is de-duplicated against them.
    """
    start = max_break_id(read_register(spark, register_path))
    staged = write_and_read(spark, breaks, work, "breaks")
    return store.publish(spark, stamp(assign_ids(staged, start), run_ts), register_path, append=True)


def latest_rows(register: DataFrame) -> DataFrame:
    """One row per break identity: latest ``detected_at``, then larger id.

    A grouped max over a struct, so each identity is reduced map-side before
    the shuffle and a break repeated on every run never forms one large group.
    """
    order = F.struct("detected_at", "break_id", *[c for c in REGISTER_COLS if c not in ("detected_at", "break_id")])
    return (
        register.groupBy(*[F.col(c) for c in IDENTITY])
        .agg(F.max(order).alias("_r"))
        .select(*[F.col("_r." + c).alias(c) for c in REGISTER_COLS])
    )


def current_break_register(register: DataFrame) -> DataFrame:
    return latest_rows(register)


def runs_on(register: DataFrame, day: dt.date) -> DataFrame:
    return register.where(F.to_date("detected_at") == F.lit(day))


def retest_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """NEW, PERSISTING or RESOLVED per identity between two runs."""
    b = before.select(*IDENTITY).distinct().withColumn("_b", F.lit(True))
    a = after.select(*IDENTITY).distinct().withColumn("_a", F.lit(True))
    j = b.alias("b").join(
        a.alias("a"),
        (F.col("b.break_code") == F.col("a.break_code"))
        & F.col("b.source_trade_id").eqNullSafe(F.col("a.source_trade_id"))
        & F.col("b.target_trade_id").eqNullSafe(F.col("a.target_trade_id")),
        "full",
    )
    return j.select(
        *[F.coalesce(F.col(f"b.{c}"), F.col(f"a.{c}")).alias(c) for c in IDENTITY],
        F.when(F.col("_b").isNull(), "NEW").when(F.col("_a").isNull(), "RESOLVED").otherwise("PERSISTING").alias("outcome"),
    )


def merge_register(register: DataFrame, fresh: DataFrame, run_ts: dt.datetime, start: int) -> DataFrame:
    """Merge a fresh run into the stored register, one row per identity.

    A stored identity keeps the id, object type and status of its latest row
    (a CLOSED break seen again reopens) and its first detection time; a fresh
    one gets status OPEN, the run time and an id after ``start``.  Details come
    from the fresh run when present.  Ids for new identities are numbered by
    ``assign_ids`` on a stable input, so the caller stages ``fresh`` first.
    """
    ident = [F.col(c) for c in IDENTITY]
    stored = register.groupBy(*ident).agg(
        F.max(F.struct("detected_at", "break_id", "object_type", "status", "details")).alias("_r"),
        F.min("detected_at").alias("_first"),
    )
    fr = fresh.groupBy(*ident).agg(F.min("details").alias("_fresh_details"))
    j = stored.alias("r").join(
        fr.alias("f"),
        (F.col("r.break_code") == F.col("f.break_code"))
        & F.col("r.source_trade_id").eqNullSafe(F.col("f.source_trade_id"))
        & F.col("r.target_trade_id").eqNullSafe(F.col("f.target_trade_id")),
        "full",
    ).select(
        *[F.coalesce(F.col(f"r.{c}"), F.col(f"f.{c}")).alias(c) for c in IDENTITY],
        F.col("r._r").alias("_r"), F.col("r._first").alias("_first"), F.col("f._fresh_details").alias("_fd"),
        F.col("f.break_code").isNotNull().alias("_in_fresh"),
    )
    return j


def finish_merge(joined: DataFrame, run_ts: dt.datetime, start: int, work: str) -> DataFrame:
    """Second half of the merge: ids for new identities, final columns.

    New identities are written to a folder of their own under ``work`` first.
    """
    old = joined.where(F.col("_r").isNotNull())
    new = write_and_read(joined.sparkSession, joined.where(F.col("_r").isNull()), work, "new")
    old_rows = old.select(
        F.col("_r.break_id").alias("break_id"), "break_code", F.col("_r.object_type").alias("object_type"),
        "source_trade_id", "target_trade_id", F.col("_first").alias("detected_at"),
        F.when(F.col("_in_fresh") & (F.col("_r.status") == "CLOSED"), F.lit("OPEN"))
        .otherwise(F.col("_r.status")).alias("status"),
        F.when(F.col("_in_fresh"), F.col("_fd")).otherwise(F.col("_r.details")).alias("details"),
    )
    new_rows = assign_ids(new, start).select(
        "break_id", "break_code", F.lit("TRADE").alias("object_type"), "source_trade_id", "target_trade_id",
        F.lit(run_ts).cast("timestamp_ntz").alias("detected_at"), F.lit("OPEN").alias("status"),
        F.col("_fd").alias("details"),
    )
    return old_rows.unionByName(new_rows)

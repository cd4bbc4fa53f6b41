"""Translate source ids to expected target ids through the two crosswalks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def normalize_ids(src: DataFrame, account_map: DataFrame, security_map: DataFrame) -> DataFrame:
    """Add ``exp_account_id`` and ``exp_security_id`` by two left equi-joins.

    Unmapped trades stay with NULL expected ids; a key listed k times yields k
    rows, exactly like the relational lookup.  Keys compare exactly, blanks and
    case included.  No broadcast is forced: the crosswalks grow with the data,
    so adaptive execution picks a broadcast only when the runtime size allows
    and otherwise splits the hot house account with its skew-join handling.
    """
    am = account_map.select(
        F.col("source_account_id").alias("_am_key"), F.col("target_account_id").alias("exp_account_id")
    )
    sm = security_map.select(
        F.col("source_security_id").alias("_sm_key"), F.col("target_security_id").alias("exp_security_id")
    )
    out = src.join(am, src["account_id"] == am["_am_key"], "left").drop("_am_key")
    out = out.join(sm, out["security_id"] == sm["_sm_key"], "left").drop("_sm_key")
    return out

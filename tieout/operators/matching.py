"""Legacy-id matching of source and target trades."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions.text import is_blank_id


def prefixed(df: DataFrame, prefix: str, keep=("exp_account_id", "exp_security_id")) -> DataFrame:
    """Rename every column to ``prefix + name`` except the expected ids."""
    return df.select(*[F.col(c).alias(c if c in keep else prefix + c) for c in df.columns])


def blank_targets(tgt: DataFrame) -> DataFrame:
    return tgt.where(is_blank_id(F.col("legacy_trade_id")))


def legacy_pairs(norm: DataFrame, tgt: DataFrame, how: str = "inner") -> DataFrame:
    """Join looked-up source rows (``s_``) to targets (``t_``) on the legacy id.

    One row per (source row, target row) with ``legacy_trade_id`` equal to the
    source id; repeated rows on either side multiply.  With ``how='left'`` an
    unmatched source row keeps NULL target columns.
    """
    s = prefixed(norm, "s_")
    t = prefixed(tgt.where(~is_blank_id(F.col("legacy_trade_id"))), "t_", keep=())
    return s.join(t, s["s_source_trade_id"] == t["t_legacy_trade_id"], how)

"""Conversion-window filter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.config import ReconConfig


def window_filter(df: DataFrame, cfg: ReconConfig, col: str = "trade_date") -> DataFrame:
    """Keep rows whose own ``trade_date`` lies in the window, ends included.

    The bounds are literals, so the predicate reaches the Parquet scan as a
    pushed filter and row groups outside the window are skipped.
    """
    return df.where(F.col(col).between(F.lit(cfg.start), F.lit(cfg.end)))

"""The conversion population: replay de-duplication and eligibility."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout import schemas
from tieout.config import ReconConfig, STANDARD
from tieout.operators.window import window_filter

# Tie-break order for replayed source rows: latest creation, then latest
# delivery, then status, price and gross; then the remaining columns in
# table order.  Greater wins and NULL counts as lowest.
REPLAY_ORDER = ["created_ts", "extract_date", "status", "price", "gross_amount"]


def replay_order(columns: list[str], key: str, prefix: str = "") -> Column:
    """Orders the versions of one trade; the greatest is current."""
    rest = [c for c in columns if c not in REPLAY_ORDER and c != key]
    return F.struct(*[F.col(prefix + c).alias(c) for c in [*REPLAY_ORDER, *rest]])


def dedupe_replays(raw: DataFrame, key: str = "source_trade_id") -> DataFrame:
    """One current row per trade id out of replays and re-sends.

    A grouped max over a struct ordered by ``REPLAY_ORDER`` and then every
    other column.  Struct comparison puts NULL lowest, which is the rule, and
    partial aggregation reduces each id on the map side, so a trade replayed
    many times never becomes one large group.
    """
    cols = [f.name for f in schemas.SOURCE_TRADES.fields] if key == "source_trade_id" else raw.columns
    return raw.groupBy(key).agg(F.max(replay_order(cols, key)).alias("_r")).select(
        *[(F.col(key) if c == key else F.col("_r." + c)).alias(c) for c in cols]
    )


def exclusion_reasons(exclusions: DataFrame) -> DataFrame:
    """Smallest stored reason per excluded id, and whether any row is approved."""
    return exclusions.groupBy("source_trade_id").agg(
        F.min("reason").alias("_excl_reason"),
        F.max(F.col("approved_by").isNotNull()).alias("_approved"),
    )


def eligible_population(src: DataFrame, exclusions: DataFrame, cfg: ReconConfig = STANDARD,
                        statuses=("CONFIRMED",)) -> DataFrame:
    """In-window source rows with ``exclusion_reason`` (NULL means in scope).

    An id on the exclusion list is out with its reason; otherwise a status
    other than exactly one of ``statuses`` is out as 'STATUS'.
    """
    ex = exclusion_reasons(exclusions).select("source_trade_id", "_excl_reason")
    s = window_filter(src, cfg)
    j = s.join(ex, "source_trade_id", "left")
    bad_status = ~F.coalesce(F.col("status").isin(*statuses), F.lit(False))
    reason = F.coalesce(F.col("_excl_reason"), F.when(bad_status, F.lit("STATUS")))
    return j.withColumn("exclusion_reason", reason).drop("_excl_reason")

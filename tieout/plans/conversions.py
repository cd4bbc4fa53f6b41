"""What became of each source trade: converted, missing, or converted from an outdated version."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout import schemas
from tieout.config import ReconConfig, STANDARD
from tieout.functions.text import is_blank_id
from tieout.operators import rules
from tieout.operators.fingerprint import FP_KEYS, price_bucket
from tieout.operators.matching import legacy_pairs
from tieout.operators.normalize import normalize_ids
from tieout.operators.population import dedupe_replays, eligible_population, replay_order


def stale_conversions(src: DataFrame, tgt: DataFrame, cfg: ReconConfig = STANDARD) -> DataFrame:
    """Targets that differ from the current version of their source trade but agree with an older one.

    Such a trade was converted before its source changed, so converting it
    again clears its breaks.  Every version is compared once, and a target's
    versions are reduced by grouped maxima.
    """
    pairs = legacy_pairs(src.distinct(), tgt.dropDuplicates(["target_trade_id"]))
    fields = {"side": rules.side_diff(), "quantity": rules.quantity_diff(), "price": rules.price_diff(cfg),
              "gross": rules.gross_diff(cfg), "dates": rules.date_diff()}
    differences = F.concat_ws(",", *[F.when(rules.flag(differs), F.lit(name)) for name, differs in fields.items()])
    columns = [f.name for f in schemas.SOURCE_TRADES.fields]
    agrees = F.col("differences") == ""
    versions = pairs.withColumn("differences", differences).groupBy("t_target_trade_id", "s_source_trade_id").agg(
        F.max(F.struct(replay_order(columns, "source_trade_id", "s_").alias("version"), "differences")).alias("current"),
        F.max(agrees).alias("agreed"), F.max(F.when(agrees, F.col("s_created_ts"))).alias("converted_created_ts"))
    return versions.where(F.col("agreed") & (F.col("current.differences") != "")).select(
        F.col("t_target_trade_id").alias("target_trade_id"), F.col("s_source_trade_id").alias("source_trade_id"),
        F.col("current.differences").alias("differences"), "converted_created_ts",
        F.col("current.version.created_ts").alias("current_created_ts"))


def _lookalikes(trades: DataFrame, targets: DataFrame, account_map: DataFrame, security_map: DataFrame,
                cfg: ReconConfig) -> DataFrame:
    """``(source_trade_id, alike)``: how many targets without a legacy id have the economics of each trade.

    Equal trades are counted on both sides before they meet, so many identical
    bookings cost one row.
    """
    profile = [*FP_KEYS, "price"]
    bucket = price_bucket(F.col("price"), cfg.price_tol)
    given = targets.where(is_blank_id(F.col("legacy_trade_id")) & F.col("price").isNotNull()).groupBy(*profile).agg(
        F.count("*").alias("n")).select(*FP_KEYS, F.col("price").alias("t_price"), "n", bucket.alias("bucket"))
    mapped = {"account_id": "exp_account_id", "security_id": "exp_security_id"}
    looked = normalize_ids(trades.where(F.col("price").isNotNull()), account_map, security_map).select(
        "source_trade_id", *[F.col(mapped.get(c, c)).alias(c) for c in profile]).distinct()
    kinds = looked.select(profile).distinct().withColumn("bucket", F.explode(F.array(bucket - 1, bucket, bucket + 1)))
    alike = kinds.join(given, [*FP_KEYS, "bucket"]).where(
        F.abs(F.col("price") - F.col("t_price")) <= F.lit(cfg.price_tol)).groupBy(*profile).agg(F.sum("n").alias("n"))
    return looked.join(alike, profile).groupBy("source_trade_id").agg(F.sum("n").alias("alike"))


def conversion_ledger(src: DataFrame, tgt: DataFrame, account_map: DataFrame, security_map: DataFrame,
                      exclusions: DataFrame, cfg: ReconConfig = STANDARD) -> DataFrame:
    """Every current in-window source trade with what became of it and how many targets show it.

    In this order: EXCLUDED from the population; CONVERTED, a target of the
    window carries its id; OUTSIDE_WINDOW, a target of another date does;
    ID_VARIANT, the id differs in case or outer blanks only; LOOKALIKE, a
    target without a legacy id has its economics; NOT_FOUND.
    """
    trades = eligible_population(dedupe_replays(src), exclusions, cfg)
    targets = tgt.select("target_trade_id", "legacy_trade_id", *FP_KEYS, "price").dropDuplicates(["target_trade_id"])
    plain = lambda c: F.upper(F.trim(c))
    inside = F.col("trade_date").between(F.lit(cfg.start), F.lit(cfg.end))
    exact = targets.where(F.col("legacy_trade_id").isNotNull()).groupBy("legacy_trade_id").agg(
        F.count_if(inside).alias("inside"), F.count_if(~inside).alias("outside"))
    variants = exact.groupBy(plain("legacy_trade_id").alias("variant")).agg(
        F.sum(F.col("inside") + F.col("outside")).alias("variants"))
    alike = _lookalikes(trades.where(F.col("exclusion_reason").isNull()), targets, account_map, security_map, cfg)
    known = (trades.select("source_trade_id", "exclusion_reason")
             .join(exact, F.col("source_trade_id") == F.col("legacy_trade_id"), "left")
             .join(variants, plain("source_trade_id") == F.col("variant"), "left")
             .join(alike, "source_trade_id", "left"))
    outcome, count = F.when(F.col("exclusion_reason").isNotNull(), "EXCLUDED"), F.when(
        F.col("exclusion_reason").isNotNull(), 0)
    for name, found in (("CONVERTED", "inside"), ("OUTSIDE_WINDOW", "outside"), ("ID_VARIANT", "variants"),
                        ("LOOKALIKE", "alike")):
        outcome, count = outcome.when(F.col(found) > 0, name), count.when(F.col(found) > 0, F.col(found))
    return known.select("source_trade_id", "exclusion_reason", outcome.otherwise("NOT_FOUND").alias("outcome"),
                        count.otherwise(0).cast("long").alias("target_count"))

"""Learned fallback matcher for trades without a usable legacy id.

Trades that the legacy id matched are labelled examples: each matched pair
is a positive, and the same source with the target next in quantity, of the
same security and side, is a negative.  A logistic regression (Spark ML,
trained on the cluster) learns how much each economic difference weighs.
Unmatched sources are then scored against the blank-id and orphan targets
that could be the same trade.

Candidates agree in trade date, account, security and side, and are close in
at least one of quantity, gross amount and price (``BANDS``), so a trade whose
quantity was converted wrongly is still found by its price.  Each band is an
equi-join: a value falls in a bucket on a logarithmic scale and a target is
offered to its own and both neighbouring buckets, so only pairs that can be
close meet, and the exact test runs on those.  Target copies (rows equal in
target id) and repeated source rows are joined once.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.config import ReconConfig, STANDARD
from tieout.functions.text import is_blank_id
from tieout.operators.fingerprint import unmatched_sources, unmatched_targets
from tieout.operators.matching import prefixed
from tieout.operators.numbering import number_partitions
from tieout.session import scratch_folder

BLOCK = ["trade_date", "account_id", "security_id", "side"]
MEASURES = ["quantity", "price", "gross_amount", "settle_date", "currency", "trader", "status"]
FEATURES = ["qty_gap", "price_gap", "gross_gap", "settle_same", "currency_same", "trader_same", "status_same"]

# Targets in order of security, side and quantity that one group of a window holds.
NEXT_BLOCK = 1 << 16

# Relative gaps; a pair within any of them is a candidate.
BANDS = {"quantity": 0.05, "gross_amount": 0.05, "price": 0.0001}
# Bucket of a zero; far from any logarithmic bucket of a decimal.
_ZERO_BUCKET = -(10 ** 9)


def _rel_gap(a: Column, b: Column) -> Column:
    """|a - b| relative to |a|, capped at 1; a missing value counts as 1."""
    gap = F.abs(a.cast("double") - b.cast("double")) / F.greatest(F.abs(a.cast("double")), F.lit(1e-9))
    return F.coalesce(F.least(gap, F.lit(1.0)), F.lit(1.0))


def _same(a: Column, b: Column) -> Column:
    return F.when(a.eqNullSafe(b), 1.0).otherwise(0.0)


def pair_features(pairs: DataFrame) -> DataFrame:
    """Numeric features of (``s_``, ``t_``) pairs."""
    s, t = (lambda c: F.col("s_" + c)), (lambda c: F.col("t_" + c))
    return pairs.select(
        "*",
        _rel_gap(s("quantity"), t("quantity")).alias("qty_gap"),
        _rel_gap(s("price"), t("price")).alias("price_gap"),
        _rel_gap(s("gross_amount"), t("gross_amount")).alias("gross_gap"),
        _same(s("settle_date"), t("settle_date")).alias("settle_same"),
        _same(s("currency"), t("currency")).alias("currency_same"),
        _same(s("trader"), t("trader")).alias("trader_same"),
        _same(s("status"), t("status")).alias("status_same"),
    )


def _blocked(norm: DataFrame) -> DataFrame:
    """Source rows keyed by the target ids they should carry."""
    return prefixed(norm, "s_").withColumn("b_account_id", F.col("exp_account_id")) \
        .withColumn("b_security_id", F.col("exp_security_id")) \
        .withColumn("b_trade_date", F.col("s_trade_date")).withColumn("b_side", F.col("s_side"))


def _target_block(tgt: DataFrame) -> DataFrame:
    t = prefixed(tgt, "t_", keep=())
    for c in BLOCK:
        t = t.withColumn("b_" + c, F.col("t_" + c))
    return t


def training_pairs(norm: DataFrame, tw: DataFrame) -> DataFrame:
    """Labelled pairs: legacy-id matches (1) and close non-matches (0).

    Targets are first reduced to one row per target id (copies are equal), so
    a copy never becomes the negative partner of its own trade.  The negative
    of a matched target is the next one by security, side and quantity.  It is
    found by sorting and numbering, so a much traded security spreads over many
    tasks.
    """
    keyed = tw.where(~is_blank_id(F.col("legacy_trade_id"))).dropDuplicates(["target_trade_id"])
    in_order = prefixed(keyed, "t_").orderBy("t_security_id", "t_side", "t_quantity", "t_target_trade_id").checkpoint()
    t = _with_next(number_partitions(in_order, "_n"), "_n", ["t_target_trade_id", *["t_" + c for c in MEASURES]])
    s = prefixed(norm.where(F.col("exp_account_id").isNotNull() & F.col("exp_security_id").isNotNull()), "s_")
    j = s.join(t, (F.col("s_source_trade_id") == F.col("t_legacy_trade_id"))
               & (F.col("s_trade_date") == F.col("t_trade_date")) & (F.col("exp_account_id") == F.col("t_account_id"))
               & (F.col("exp_security_id") == F.col("t_security_id")) & (F.col("s_side") == F.col("t_side")))
    # Both pairs of a trade come from one joined row; without a close non-match the second is NULL.
    own = F.struct("t_target_trade_id", *["t_" + c for c in MEASURES])
    both = F.array(F.struct(F.lit(1.0).alias("label"), own.alias("t")),
                   F.when(F.col("_next").isNotNull(), F.struct(F.lit(0.0).alias("label"), F.col("_next").alias("t"))))
    pairs = j.select("s_source_trade_id", *["s_" + c for c in MEASURES], F.inline(both)).where("label IS NOT NULL")
    return pair_features(pairs.select("*", "t.*").drop("t"))


def _with_next(t: DataFrame, number: str, columns: list[str]) -> DataFrame:
    """Numbered targets with ``columns`` of the next one as ``_next``, NULL if that is no close non-match.

    Rows are taken in blocks of ``NEXT_BLOCK`` numbers; the first row of a block
    also ends the block before it.
    """
    block = F.floor(F.col(number) / NEXT_BLOCK)
    starts = F.col(number) % NEXT_BLOCK == 0
    t = t.withColumn("_block", F.explode(F.when(starts, F.array(block, block - 1)).otherwise(F.array(block))))
    after = lambda c: F.lead(c).over(Window.partitionBy("_block").orderBy(number))
    close = ((after("t_security_id") == F.col("t_security_id")) & (after("t_side") == F.col("t_side"))
             & (after("t_legacy_trade_id") != F.col("t_legacy_trade_id")))
    t = t.withColumn("_next", F.when(close, after(F.struct(*columns))))
    return t.where(F.col("_block") == block).drop("_block", number)


def train_matcher(labelled: DataFrame, max_iter: int = 50) -> PipelineModel:
    stages = [VectorAssembler(inputCols=FEATURES, outputCol="features"),
              LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=0.001)]
    return Pipeline(stages=stages).fit(labelled)


def log_bucket(v: Column, band: float) -> Column:
    """Logarithmic bucket of the size of ``v``; values within ``band`` of each
    other fall in the same or neighbouring buckets."""
    mag = F.floor(F.log(F.abs(v.cast("double"))) / F.lit(-math.log1p(-band))).cast("long")
    return F.when(v == 0, F.lit(_ZERO_BUCKET)).otherwise(mag)


def _close(measure: str, band: float) -> Column:
    """Same sign and within ``band`` relative to the source; false when either value is missing."""
    s, t = F.col("s_" + measure), F.col("t_" + measure)
    same_sign = F.signum(s.cast("double")) == F.signum(t.cast("double"))
    return F.coalesce((_rel_gap(s, t) <= F.lit(band)) & same_sign, F.lit(False))


def candidate_pairs(norm: DataFrame, sw: DataFrame, tw: DataFrame, bands: dict[str, float] | None = None) -> DataFrame:
    """Unmatched mapped sources against blank-id or orphan targets of their
    block that are close in at least one of the measures in ``bands``."""
    bands = bands or BANDS
    s = _blocked(unmatched_sources(norm, tw).distinct())
    t = _target_block(unmatched_targets(sw, tw).dropDuplicates(["target_trade_id"]))

    def places(side: str, reach: int) -> Column:
        return F.explode(F.flatten(F.array(*[
            F.array(*[F.struct(F.lit(m).alias("measure"), (log_bucket(F.col(side + m), band) + d).alias("bucket"))
                      for d in range(-reach, reach + 1)]) for m, band in bands.items()])))

    s = s.select("*", places("s_", 0).alias("_at")).select("*", "_at.*").drop("_at")
    t = t.select("*", places("t_", 1).alias("_at")).select("*", "_at.*").drop("_at")
    keys = ["b_" + c for c in BLOCK] + ["measure", "bucket"]
    # A pair that is close in several measures meets once for each; the first one keeps it.
    first = F.coalesce(*[F.when(_close(m, band), F.lit(m)) for m, band in bands.items()])
    j = s.join(t, keys).where(F.col("measure") == first).drop(*keys)
    return pair_features(j)


def score(model: PipelineModel, pairs: DataFrame, threshold: float = 0.5) -> DataFrame:
    scored = model.transform(pairs)
    prob = vector_to_array(F.col("probability"))[1]
    return scored.select(
        F.col("s_source_trade_id").alias("source_trade_id"), F.col("t_target_trade_id").alias("target_trade_id"),
        prob.alias("match_score"), (prob >= threshold).alias("predicted_match"),
    )


def learned_fallback_matcher(norm: DataFrame, sw: DataFrame, tw: DataFrame, cfg: ReconConfig = STANDARD) -> DataFrame:
    """Train on the matched trades and score the unmatched pairs.

    Training reads its examples several times and the looked-up sources are
    needed twice, so both are written once.
    """
    spark, folder = norm.sparkSession, scratch_folder(norm.sparkSession, "matcher")
    norm.where(F.col("exp_account_id").isNotNull() & F.col("exp_security_id").isNotNull()).write.parquet(f"{folder}/sources")
    norm = spark.read.parquet(f"{folder}/sources")
    training_pairs(norm, tw).select("label", *FEATURES).write.parquet(f"{folder}/examples")
    model = train_matcher(spark.read.parquet(f"{folder}/examples"))
    return score(model, candidate_pairs(norm, sw, tw))

"""Sign-off figures: mapping coverage, completeness, accuracy, exceptions, gate.

Each metric is one aggregation pass producing one row; the gate combines the
one-row results by joining on a constant single-row key.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.config import ReconConfig, STANDARD
from tieout.functions.text import is_blank_id, norm_status
from tieout.operators.matching import legacy_pairs
from tieout.operators.rules import flag, gross_diff, price_diff, quantity_diff, raw_flag_columns, RAW_FLAGS
from tieout.operators.window import window_filter
from tieout.plans import reconcile as R
from tieout.plans.register import current_break_register
from tieout.plans.lifecycle import apply_waivers
from tieout.plans.reports import summary_register_tieout


def one_row_join(*frames: DataFrame) -> DataFrame:
    """Put one-row results side by side without a join.

    Each frame is padded with NULL columns of the others, the frames are
    unioned, and one global aggregation keeps each column's value.
    """
    fields = [(f.name, f.dataType) for df in frames for f in df.schema.fields]
    padded = []
    for df in frames:
        own = set(df.columns)
        padded.append(df.select(*[F.col(n) if n in own else F.lit(None).cast(t).alias(n) for n, t in fields]))
    out = padded[0]
    for p in padded[1:]:
        out = out.unionByName(p)
    return out.agg(*[F.max(n).alias(n) for n, _ in fields])


def _mapped_keys(m: DataFrame, key: str, target: str) -> DataFrame:
    return m.where(F.col(target).isNotNull()).select(F.col(key).alias("_id")).distinct()


def unmapped_ids(src_w: DataFrame, account_map: DataFrame, security_map: DataFrame) -> DataFrame:
    """(map_name, source_id) for each in-window id with no non-NULL mapping."""
    acct = src_w.select(F.lit("account").alias("map_name"), F.col("account_id").alias("source_id"),
                        "trade_date")
    sec = src_w.select(F.lit("security").alias("map_name"), F.col("security_id").alias("source_id"),
                       "trade_date")
    a = acct.join(_mapped_keys(account_map, "source_account_id", "target_account_id"),
                  acct["source_id"] == F.col("_id"), "left_anti")
    s = sec.join(_mapped_keys(security_map, "source_security_id", "target_security_id"),
                 sec["source_id"] == F.col("_id"), "left_anti")
    return a.unionByName(s)


def mapping_coverage(src: DataFrame, account_map: DataFrame, security_map: DataFrame,
                     cfg: ReconConfig = STANDARD) -> DataFrame:
    """Distinct in-window source ids per crosswalk and how many have no target.

    Trades are reduced to their distinct ids before the crosswalks are looked up.
    """
    named = lambda kind, c: F.struct(F.lit(kind).alias("map_name"), F.col(c).alias("source_id"))
    ids = window_filter(src, cfg).select(F.explode(F.array(
        named("account", "account_id"), named("security", "security_id"))).alias("x")).select("x.*").distinct()
    mapped = [_mapped_keys(m, f"source_{kind}_id", f"target_{kind}_id").select(
        F.lit(kind).alias("map_name"), F.col("_id").alias("source_id"), F.lit(1).alias("_mapped"))
        for kind, m in (("account", account_map), ("security", security_map))]
    agg = ids.join(mapped[0].unionByName(mapped[1]), ["map_name", "source_id"], "left").groupBy("map_name").agg(
        F.count(F.lit(1)).alias("in_scope_ids"), F.count_if(F.col("_mapped").isNull()).alias("unmapped_ids"))
    names = ids.sparkSession.createDataFrame([("account",), ("security",)], "map_name string")
    out = names.join(agg, "map_name", "left").select(
        "map_name",
        F.coalesce("in_scope_ids", F.lit(0)).cast("long").alias("in_scope_ids"),
        F.coalesce("unmapped_ids", F.lit(0)).cast("long").alias("unmapped_ids"),
    )
    return out.withColumn(
        "coverage",
        F.when(F.col("in_scope_ids") > 0,
               (F.col("in_scope_ids") - F.col("unmapped_ids")).cast("double") / F.col("in_scope_ids")),
    )


def completeness_metrics(src: DataFrame, tgt: DataFrame, cfg: ReconConfig = STANDARD) -> DataFrame:
    """One row of completeness counts; one shuffle of each side on the trade id.

    Source ids and target legacy ids are each reduced to one row per id first
    (with a row count), then full-outer-joined, so a hot id never multiplies.
    """
    s = window_filter(src, cfg).select(F.col("source_trade_id").alias("id")).distinct().withColumn("_s", F.lit(1))
    tw = window_filter(tgt, cfg)
    t = tw.where(~is_blank_id(F.col("legacy_trade_id"))).groupBy(F.col("legacy_trade_id").alias("id")).agg(
        F.count(F.lit(1)).alias("_rows")
    )
    j = s.join(t, "id", "full")
    ids = j.agg(
        F.count("_s").alias("source_in_scope"),
        F.count_if(F.col("_s").isNotNull() & F.col("_rows").isNotNull()).alias("source_matched"),
        F.count_if(F.col("_s").isNotNull() & F.col("_rows").isNull()).alias("source_missing"),
        F.coalesce(F.sum(F.when(F.col("_s").isNotNull(), F.col("_rows"))), F.lit(0)).alias("target_matched_rows"),
        F.count_if(F.col("_rows") > 1).alias("duplicate_legacy_ids"),
        F.coalesce(F.sum(F.when(F.col("_s").isNull(), F.col("_rows"))), F.lit(0)).alias("orphan_target_rows"),
    )
    blank = tw.agg(F.count_if(is_blank_id(F.col("legacy_trade_id"))).alias("blank_legacy_rows"))
    return one_row_join(ids, blank).select(
        *[F.col(c).cast("long").alias(c) for c in (
            "source_in_scope", "source_matched", "source_missing", "target_matched_rows",
            "duplicate_legacy_ids", "blank_legacy_rows", "orphan_target_rows")]
    )


def accuracy_metrics(src, tgt, account_map, security_map, taxonomy, cfg: ReconConfig = STANDARD) -> DataFrame:
    """Pair counts and the economic match rate from the raw field flags.

    The rate uses each rule on its own, so a side break hiding a quantity
    difference still lowers it.  High/MED counts come from first-rule codes.
    """
    norm = R.looked_up_sources(src, account_map, security_map, cfg)
    tw = R.targets_in_window(tgt, cfg)
    pairs = legacy_pairs(norm, tw).select(
        *raw_flag_columns(cfg),
        F.coalesce(*[F.when(p, F.lit(c)) for c, p in R.field_rules(cfg)]).alias("_code"),
    )
    tax = taxonomy.select(F.col("break_code").alias("_code"), "severity")
    j = pairs.join(tax, "_code", "left")
    any_flag = F.lit(False)
    for f in RAW_FLAGS:
        any_flag = any_flag | F.col(f)
    econ = ~(F.col("quantity_diff") | F.col("price_diff") | F.col("gross_diff"))
    return j.agg(
        F.count(F.lit(1)).alias("matched_pairs"),
        F.count_if(~any_flag).alias("clean_pairs"),
        F.count_if(any_flag).alias("mismatched_pairs"),
        F.count_if(F.col("severity") == "HIGH").alias("high_breaks"),
        F.count_if(F.col("severity") == "MED").alias("med_breaks"),
        F.count_if(econ).alias("_econ"),
    ).select(
        *[F.col(c).cast("long").alias(c) for c in
          ("matched_pairs", "clean_pairs", "mismatched_pairs", "high_breaks", "med_breaks")],
        F.when(F.col("matched_pairs") > 0, F.col("_econ").cast("double") / F.col("matched_pairs"))
        .alias("economic_match_rate"),
    )


def exception_status(register: DataFrame, taxonomy: DataFrame) -> DataFrame:
    cur = current_break_register(register)
    tax = taxonomy.select("break_code", "severity")
    j = cur.join(tax, "break_code")
    op = F.col("status") == "OPEN"
    return j.agg(
        F.count_if(op & (F.col("severity") == "HIGH")).alias("open_high"),
        F.count_if(op & (F.col("severity") == "MED")).alias("open_med"),
        F.count_if(op & (F.col("severity") == "LOW")).alias("open_low"),
        F.count_if(F.col("status") == "WAIVED").alias("waived"),
    ).select(*[F.col(c).cast("long").alias(c) for c in ("open_high", "open_med", "open_low", "waived")])


def signoff_gate(src, tgt, account_map, security_map, taxonomy, register, waivers, exclusions, summary,
                 cfg: ReconConfig = STANDARD, as_of: dt.date = dt.date(2026, 2, 13),
                 accuracy_target: Decimal = Decimal("0.995")) -> DataFrame:
    """Go-live verdict from completeness, accuracy, governance and tie-out tests.

    Thresholds are parameters.  PASS_WITH_EXCEPTIONS means a test passes only
    through approved exclusions or waivers.
    """
    # One meeting of trades and targets gives both the match rate and the trades without a target.
    pairs = legacy_pairs(R.looked_up_sources(src, account_map, security_map, cfg), R.targets_in_window(tgt, cfg), "left")
    differs = flag(quantity_diff()) | flag(price_diff(cfg)) | flag(gross_diff(cfg))
    matched = F.col("t_legacy_trade_id").isNotNull()
    trades = pairs.groupBy(F.col("s_source_trade_id").alias("source_trade_id")).agg(
        F.count_if(matched).alias("pairs"), F.count_if(matched & ~differs).alias("equal"))
    approved = exclusions.where(F.col("approved_by").isNotNull()).select(
        "source_trade_id", F.lit(True).alias("approved")).distinct()
    figures = trades.join(approved, "source_trade_id", "left").agg(
        F.count_if(F.col("pairs") == 0).alias("source_missing"),
        F.count_if((F.col("pairs") == 0) & F.col("approved").isNull()).alias("_unexpl"),
        F.sum("pairs").alias("_pairs"), F.sum("equal").alias("_equal"))
    completeness = F.when(F.col("source_missing") == 0, "PASS").when(F.col("_unexpl") == 0, "PASS_WITH_EXCEPTIONS") \
        .otherwise("FAIL")
    rate = F.when(F.col("_pairs") > 0, F.col("_equal").cast("double") / F.col("_pairs"))
    accuracy = F.when(rate >= float(accuracy_target), "PASS").otherwise("FAIL")

    cur = apply_waivers(current_break_register(register), waivers)
    tax = taxonomy.select("break_code", "severity")
    high = cur.join(tax, "break_code").where(F.col("severity") == "HIGH").select(norm_status(F.col("status")).alias("st"))
    gov = high.agg(
        F.count_if(~F.col("st").isin("CLOSED", "WAIVED") | F.col("st").isNull()).alias("_unres"),
        F.count_if(F.col("st") == "WAIVED").alias("_waived"),
    )
    governance = F.when(F.col("_unres") > 0, "FAIL").when(F.col("_waived") > 0, "PASS_WITH_EXCEPTIONS") \
        .otherwise("PASS")

    ties = summary_register_tieout(register, taxonomy, summary, as_of).agg(
        F.coalesce(F.min(F.col("tied").cast("int")), F.lit(1)).alias("_ties")
    )
    one = one_row_join(figures, gov, ties)
    g = one.select(
        completeness.alias("completeness"), accuracy.alias("accuracy"), governance.alias("governance"),
        (F.col("_ties") == 1).alias("summary_ties"),
    )
    tests = [F.col("completeness"), F.col("accuracy"), F.col("governance")]
    all_pass = F.lit(True)
    none_fail = F.lit(True)
    for c in tests:
        all_pass = all_pass & (c == "PASS")
        none_fail = none_fail & (c != "FAIL")
    verdict = (
        F.when(all_pass & F.col("summary_ties"), "APPROVED")
        .when(none_fail & F.col("summary_ties"), "APPROVED_WITH_EXCEPTIONS")
        .otherwise("NOT_APPROVED")
    )
    return g.withColumn("verdict", verdict)

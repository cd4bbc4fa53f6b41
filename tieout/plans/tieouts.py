"""Aggregate tie-outs between two systems, and a generic spec-driven control.

A tie-out rolls each side up to a key after mapping and compares totals.
Both sides are aggregated before they are joined, so only one row per key
and partition crosses the shuffle, whatever the skew of the key.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal
from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.config import ReconConfig, STANDARD
from tieout.functions.text import is_blank_id
from tieout.operators.population import dedupe_replays
from tieout.operators.window import window_filter


def _mapped(m: DataFrame, key: str, target: str, alias_key: str, alias_target: str) -> DataFrame:
    return m.where(F.col(target).isNotNull()).select(F.col(key).alias(alias_key), F.col(target).alias(alias_target))


def position_tieout(src, tgt, account_map, security_map, cfg: ReconConfig = STANDARD) -> DataFrame:
    """Net traded quantity per (target account, target security) on both sides."""
    signed = lambda: F.when(F.col("side") == "BUY", F.col("quantity")).when(F.col("side") == "SELL", -F.col("quantity"))
    s = window_filter(dedupe_replays(src), cfg).where(F.col("side").isin("BUY", "SELL"))
    s = s.join(_mapped(account_map, "source_account_id", "target_account_id", "account_id", "_ta"), "account_id")
    s = s.join(_mapped(security_map, "source_security_id", "target_security_id", "security_id", "_ts"), "security_id")
    sq = s.groupBy(F.col("_ta").alias("account_id"), F.col("_ts").alias("security_id")).agg(
        F.sum(signed()).alias("source_qty"))
    t = window_filter(tgt, cfg).dropDuplicates(["target_trade_id"]).where(F.col("side").isin("BUY", "SELL"))
    tq = t.groupBy("account_id", "security_id").agg(F.sum(signed()).alias("target_qty"))
    j = sq.join(tq, ["account_id", "security_id"], "full")
    zero = F.lit(0).cast("decimal(38,6)")
    sv = F.coalesce(F.col("source_qty").cast("decimal(38,6)"), zero)
    tv = F.coalesce(F.col("target_qty").cast("decimal(38,6)"), zero)
    return j.select(
        "account_id", "security_id", sv.alias("source_qty"), tv.alias("target_qty"),
        (tv - sv).cast("decimal(38,6)").alias("diff"), ((tv - sv) == 0).alias("tied"),
    )


def settlement_cash_tieout(src, tgt, account_map, cfg: ReconConfig = STANDARD,
                           tol: Decimal = Decimal("1.00")) -> DataFrame:
    """Expected settlement cash per (account, currency, settle date): sells in, buys out."""
    cash = lambda: F.when(F.col("side") == "SELL", F.col("gross_amount")).when(
        F.col("side") == "BUY", -F.col("gross_amount"))
    keep = F.col("gross_amount").isNotNull() & F.col("settle_date").isNotNull() & F.col("side").isin("BUY", "SELL")
    s = window_filter(dedupe_replays(src), cfg).where(keep)
    s = s.join(_mapped(account_map, "source_account_id", "target_account_id", "account_id", "_ta"), "account_id")
    sc = s.groupBy(F.col("_ta").alias("account_id"), "currency", "settle_date").agg(F.sum(cash()).alias("source_cash"))
    t = window_filter(tgt, cfg).dropDuplicates(["target_trade_id"]).where(keep)
    tc = t.groupBy("account_id", "currency", "settle_date").agg(F.sum(cash()).alias("target_cash"))
    k = ["account_id", "currency", "settle_date"]
    j = sc.alias("a").join(
        tc.alias("b"),
        (F.col("a.account_id") == F.col("b.account_id")) & F.col("a.currency").eqNullSafe(F.col("b.currency"))
        & (F.col("a.settle_date") == F.col("b.settle_date")),
        "full",
    )
    zero = F.lit(0).cast("decimal(38,2)")
    sv = F.coalesce(F.col("a.source_cash").cast("decimal(38,2)"), zero)
    tv = F.coalesce(F.col("b.target_cash").cast("decimal(38,2)"), zero)
    diff = (tv - sv).cast("decimal(38,2)")
    return j.select(
        *[F.coalesce(F.col(f"a.{c}"), F.col(f"b.{c}")).alias(c) for c in k],
        sv.alias("source_cash"), tv.alias("target_cash"), diff.alias("diff"), (F.abs(diff) <= F.lit(tol)).alias("tied"),
    )


# ---- generic control --------------------------------------------------------

@dataclass
class TieSpec:
    """How to reconcile any pair of tables.

    ``left_key``/``right_key`` name the matching key columns.  ``left_rollup``
    and ``right_rollup`` map output measure names to aggregate expressions,
    applied per key before matching; without a roll-up the other columns are
    the measures, and a key must be on one row.  ``rules`` is an ordered list
    of (code, predicate) over the matched row, whose measures are prefixed
    ``l_`` and ``r_``; the first true rule is the row's status.  ``left_map``
    translates left keys through a crosswalk (left key column -> (map frame,
    source col, target col)).
    """

    left_key: Sequence[str]
    right_key: Sequence[str]
    left_rollup: dict[str, Column] = field(default_factory=dict)
    right_rollup: dict[str, Column] = field(default_factory=dict)
    rules: Sequence[tuple[str, Callable[[], Column]]] = ()
    left_map: dict = field(default_factory=dict)
    key_names: Sequence[str] | None = None
    matched_status: str = "MATCHED"
    left_only_status: str = "MISSING_RIGHT"
    right_only_status: str = "MISSING_LEFT"


def _blank(df: DataFrame, keys: Sequence[str]) -> Column:
    """True when a key column is NULL, or '' in a text column."""
    found = F.lit(False)
    for k in keys:
        found = found | (is_blank_id(F.col(k)) if df.schema[k].dataType.typeName() == "string" else F.col(k).isNull())
    return found


def _per_key(df: DataFrame, keys: Sequence[str], names: Sequence[str], rollup: dict[str, Column],
             prefix: str) -> DataFrame:
    """One row per key and ``_gap`` with its measures; ``_<prefix>`` counts its rows, 1 after a roll-up."""
    n = F.count(F.lit(1))
    single = {c: F.when(n == 1, F.first(c)) for c in df.columns if c not in keys and c != "_gap"}
    measures = [e.alias(prefix + name) for name, e in (rollup or single).items()]
    rows = F.max(F.lit(1)) if rollup else n
    return df.groupBy(*[F.col(k).alias(name) for k, name in zip(keys, names, strict=True)], "_gap").agg(
        *measures, rows.alias("_" + prefix))


def reconcile_tables(left: DataFrame, right: DataFrame, spec: TieSpec) -> DataFrame:
    """Roll up, map, match on keys (full outer) and classify each key.

    Output: the key columns, every measure as ``l_*`` and ``r_*``, and
    ``status``, the first that holds: BLANK_LEFT_KEY or BLANK_RIGHT_KEY;
    UNMAPPED, a left key without a target in its crosswalk, given as it was;
    the side a key is missing from; DUPLICATE_KEY, several rows on a side
    without a roll-up, whose measures are NULL; the first failed rule; or the
    matched status.  Keys with a gap match nothing.
    """
    names = list(spec.key_names or spec.left_key)
    left = left.withColumn("_gap", F.when(_blank(left, spec.left_key), "BLANK_LEFT_KEY").otherwise(""))
    right = right.withColumn("_gap", F.when(_blank(right, spec.right_key), "BLANK_RIGHT_KEY").otherwise(""))
    for col, (m, src, tgt) in spec.left_map.items():
        mm = m.where(F.col(tgt).isNotNull()).select(F.col(src).alias("_mk"), F.col(tgt).alias("_mt"))
        left = left.join(mm, left[col] == mm["_mk"], "left").withColumn(
            "_gap", F.when((F.col("_gap") == "") & F.col("_mt").isNull(), "UNMAPPED").otherwise(F.col("_gap"))
        ).withColumn(col, F.coalesce("_mt", col)).drop("_mk", "_mt")
    j = _per_key(left, spec.left_key, names, spec.left_rollup, "l_").join(
        _per_key(right, spec.right_key, names, spec.right_rollup, "r_"), [*names, "_gap"], "full")
    status = (F.when(F.col("_gap") != "", F.col("_gap")).when(F.col("_l_").isNull(), spec.right_only_status)
              .when(F.col("_r_").isNull(), spec.left_only_status)
              .when((F.col("_l_") > 1) | (F.col("_r_") > 1), "DUPLICATE_KEY"))
    for code, pred in spec.rules:
        status = status.when(pred(), F.lit(code))
    return j.withColumn("status", status.otherwise(spec.matched_status)).drop("_l_", "_r_", "_gap")


def price_tieout(src: DataFrame, tgt: DataFrame, security_map: DataFrame, cfg: ReconConfig = STANDARD) -> DataFrame:
    """Pricing validation: each system's price range per (trade date, target
    security), through the generic control.

    Priced in-window trades are rolled up per key on each side (trade count,
    total quantity, lowest and highest price; replays and target copies count
    once), the source security is mapped, and the keys are matched.  A key
    fails with PRICE_RANGE_DIFF when either end of the range differs by more
    than the price tolerance, else COUNT_DIFF when the trade counts differ.
    Securities without a mapping keep their source id, with UNMAPPED.
    """
    roll = {"trades": F.count(F.lit(1)), "quantity": F.sum("quantity"),
            "low_price": F.min("price"), "high_price": F.max("price")}
    tol = F.lit(cfg.price_tol)

    def beyond(c):
        return F.abs(F.col("l_" + c) - F.col("r_" + c)) > tol

    spec = TieSpec(
        left_key=["trade_date", "security_id"], right_key=["trade_date", "security_id"],
        left_rollup=roll, right_rollup=roll,
        left_map={"security_id": (security_map, "source_security_id", "target_security_id")},
        rules=[
            ("PRICE_RANGE_DIFF", lambda: beyond("low_price") | beyond("high_price")),
            ("COUNT_DIFF", lambda: F.col("l_trades") != F.col("r_trades")),
        ],
        left_only_status="NO_TARGET_PRICES", right_only_status="NO_SOURCE_PRICES",
    )
    left = window_filter(dedupe_replays(src), cfg).where(F.col("price").isNotNull())
    right = window_filter(tgt, cfg).dropDuplicates(["target_trade_id"]).where(F.col("price").isNotNull())
    out = reconcile_tables(left, right, spec)
    sides = [F.col(f"{p}_{c}").alias(f"{n}_{c}") for p, n in (("l", "source"), ("r", "target"))
             for c in ("trades", "quantity", "low_price", "high_price")]
    return out.select("trade_date", "security_id", *sides, "status")


def line_amount() -> Column:
    return F.col("l_extendedprice") * (1 - F.col("l_discount")) * (1 + F.col("l_tax"))


def orders_lineitem_tieout(orders: DataFrame, lineitem: DataFrame, tol: float = 1.00) -> DataFrame:
    """Order header totals against rolled-up line amounts, per order key."""
    spec = TieSpec(
        left_key=["o_orderkey"], right_key=["l_orderkey"], key_names=["order_key"],
        left_rollup={"header_total": F.first("o_totalprice")},
        right_rollup={"lines_total": F.sum(line_amount())},
        rules=[("MISMATCHED", lambda: ~F.coalesce(
            F.abs(F.col("l_header_total") - F.col("r_lines_total")) <= tol, F.lit(False)))],
        left_only_status="NO_LINES", right_only_status="NO_HEADER",
    )
    out = reconcile_tables(orders.select("o_orderkey", "o_totalprice"),
                           lineitem.select("l_orderkey", "l_extendedprice", "l_discount", "l_tax"), spec)
    return out.select("order_key", F.col("l_header_total").alias("header_total"),
                      F.col("r_lines_total").alias("lines_total"), "status")


def allocation_tieout(allocations: DataFrame, src: DataFrame, tol: Decimal = Decimal("1.00")) -> DataFrame:
    """Each block trade's allocations against its quantity and gross amount.

    One row per block id with allocations, and per block marked ALLOCATED
    without any.  Repeated deliveries of an allocation count once, and
    allocations without a block id are left out.
    """
    total = lambda c, kind: F.coalesce(F.sum(c), F.lit(0)).cast(kind)
    given = allocations.dropDuplicates(["allocation_id"]).where(F.col("block_trade_id") != "").groupBy(
        "block_trade_id").agg(
        F.count(F.lit(1)).alias("n"), total("quantity", "decimal(38,6)").alias("quantity_sum"),
        total("gross_amount", "decimal(38,2)").alias("gross_sum"), F.count("gross_amount").alias("with_gross"))
    blocks = dedupe_replays(src).select("source_trade_id", "status", F.col("quantity").alias("block_quantity"),
                                        F.col("gross_amount").alias("block_gross")).withColumnRenamed("status", "stage")
    both = given.join(blocks, F.col("block_trade_id") == F.col("source_trade_id"), "full").where(
        F.col("n").isNotNull() | (F.col("stage") == "ALLOCATED"))
    status = (F.when(F.col("source_trade_id").isNull(), "NO_BLOCK").when(F.col("n").isNull(), "NO_ALLOCATIONS")
              .when(F.col("quantity_sum") != F.col("block_quantity"), "MISMATCH_QTY")
              .when((F.col("with_gross") == F.col("n")) & (F.abs(F.col("gross_sum") - F.col("block_gross")) > F.lit(tol)),
                    "MISMATCH_GROSS").otherwise("TIED"))
    zero = F.lit(0)
    return both.select(
        F.coalesce("block_trade_id", "source_trade_id").alias("block_trade_id"),
        F.coalesce("n", zero).cast("long").alias("allocation_count"),
        F.coalesce("quantity_sum", zero).cast("decimal(38,6)").alias("allocated_quantity"), "block_quantity",
        F.coalesce("gross_sum", zero).cast("decimal(38,2)").alias("allocated_gross"), "block_gross",
        status.alias("status"))


def allocation_breaks(allocations: DataFrame, src: DataFrame, account_map: DataFrame,
                      cfg: ReconConfig = STANDARD) -> DataFrame:
    """One row per allocation and rule that it breaks; ``block_trade_id`` as stored.

    NO_BLOCK_ID, MISSING_BLOCK (no such source trade), MAP_MISSING_ACCT,
    DUP_ALLOCATION (its account is allocated again within the block) and
    MISMATCH_PRICE against the block's current version.  Repeated deliveries
    of an allocation count once.
    """
    given = allocations.select("allocation_id", "block_trade_id", "account_id", "price").dropDuplicates(["allocation_id"])
    named = given.where(F.col("block_trade_id") != "")
    asked = named.select(F.col("block_trade_id").alias("source_trade_id")).distinct()
    blocks = dedupe_replays(src.join(asked, "source_trade_id", "left_semi")).select(
        F.col("source_trade_id").alias("block"), F.col("price").alias("block_price"))
    mapped = account_map.where(F.col("target_account_id").isNotNull()).select(
        F.col("source_account_id").alias("mapped")).distinct()
    again = named.where(F.col("account_id").isNotNull()).groupBy(
        F.col("block_trade_id").alias("again_block"), F.col("account_id").alias("again_account")).agg(
        F.count("*").alias("times")).where("times > 1")
    rows = (given.join(blocks, F.col("block_trade_id") == F.col("block"), "left")
            .join(mapped, F.col("account_id") == F.col("mapped"), "left")
            .join(again, (F.col("block_trade_id") == F.col("again_block"))
                  & (F.col("account_id") == F.col("again_account")), "left"))
    blank = is_blank_id(F.col("block_trade_id"))
    codes = F.array(
        F.when(blank, "NO_BLOCK_ID"), F.when(~blank & F.col("block").isNull(), "MISSING_BLOCK"),
        F.when(F.col("mapped").isNull(), "MAP_MISSING_ACCT"), F.when(F.col("times").isNotNull(), "DUP_ALLOCATION"),
        F.when(F.abs(F.col("price") - F.col("block_price")) > F.lit(cfg.price_tol), "MISMATCH_PRICE"))
    return rows.select("allocation_id", F.explode(F.array_compact(codes)).alias("break_code"), "block_trade_id")

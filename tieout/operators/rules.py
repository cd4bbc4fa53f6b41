"""Field rules over legacy-id pairs, as an ordered list of (code, predicate).

A rule list is data: both profiles, the optional controls and user-defined
table pairs all run through the same classifier.  Predicates use SQL
three-valued logic, and a NULL result counts as "rule does not fire".
"""

from __future__ import annotations

from decimal import Decimal
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.config import ReconConfig

Rule = tuple[str, Column]


def s(c: str) -> Column:
    return F.col("s_" + c)


def t(c: str) -> Column:
    return F.col("t_" + c)


def account_diff() -> Column:
    return t("account_id") != F.col("exp_account_id")


def security_diff() -> Column:
    return t("security_id") != F.col("exp_security_id")


def side_diff() -> Column:
    return t("side") != s("side")


def quantity_diff(tol: Column | None = None) -> Column:
    if tol is None:
        return t("quantity") != s("quantity")
    return F.abs(t("quantity") - s("quantity")) > tol


def _beyond(c: str, tol: Decimal) -> Column:
    both = s(c).isNotNull() & t(c).isNotNull()
    return both & (F.abs(t(c) - s(c)) > F.lit(tol))


def price_diff(cfg: ReconConfig) -> Column:
    return _beyond("price", cfg.price_tol)


def gross_diff(cfg: ReconConfig) -> Column:
    return _beyond("gross_amount", cfg.gross_tol)


def date_diff() -> Column:
    return (t("trade_date") != s("trade_date")) | (t("settle_date") != s("settle_date"))


def currency_diff() -> Column:
    """Currencies differ exactly; NULL against a value differs, two NULLs agree."""
    return ~t("currency").eqNullSafe(s("currency"))


def field_rules(cfg: ReconConfig, qty_tol: Column | None = None) -> list[Rule]:
    """The ordered field rules of ``cfg.profile``; the first true rule wins.

    The compact profile has no side code: a side difference is reported as a
    quantity break.  ``qty_tol`` relaxes the quantity rule to an absolute
    tolerance, and ``cfg.currency_check`` appends a currency rule last.
    """
    qty = quantity_diff(qty_tol)
    if cfg.profile == "compact":
        head = [("MISMATCH_QTY", side_diff()), ("MISMATCH_QTY", qty)]
    else:
        head = [("MISMATCH_SIDE", side_diff()), ("MISMATCH_QTY", qty)]
    rules = [("MAP_MISSING_ACCT", account_diff()), ("MAP_MISSING_SEC", security_diff())]
    rules += head
    rules += [
        ("MISMATCH_PRICE", price_diff(cfg)),
        ("MISMATCH_GROSS", gross_diff(cfg)),
        ("MISMATCH_DATES", date_diff()),
    ]
    if cfg.currency_check:
        rules.append(("MISMATCH_CURRENCY", currency_diff()))
    return rules


def first_break(rules: Sequence[Rule]) -> Column:
    """Code of the first rule that is true, NULL for a clean pair."""
    expr = None
    for code, pred in rules:
        expr = F.when(pred, F.lit(code)) if expr is None else expr.when(pred, F.lit(code))
    return expr


def flag(pred: Column) -> Column:
    """A rule evaluated on its own: true or false, never NULL."""
    return F.coalesce(pred, F.lit(False))


RAW_FLAGS = ["account_diff", "security_diff", "side_diff", "quantity_diff", "price_diff", "gross_diff", "date_diff"]


def raw_flag_columns(cfg: ReconConfig) -> list[Column]:
    preds = [account_diff(), security_diff(), side_diff(), quantity_diff(), price_diff(cfg), gross_diff(cfg), date_diff()]
    return [flag(p).alias(n) for n, p in zip(RAW_FLAGS, preds)]


def quantity_tolerances(rules: DataFrame) -> DataFrame:
    """One tolerance per source security: the smallest non-NULL, negatives as 0."""
    return rules.groupBy("source_security_id").agg(
        F.greatest(F.min("quantity_tol"), F.lit(Decimal("0")).cast("decimal(20,6)")).alias("quantity_tol")
    ).where(F.col("quantity_tol").isNotNull())

"""Column expressions shared by the checks and reports.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed diagnostic texts of the completeness breaks.
MISSING_TEXT = "No matching target trade by legacy_trade_id"
NO_LEGACY_TEXT = "Target trade missing legacy_trade_id"


def labelled(*parts) -> Column:
    """Concatenate literal labels and column values, printing NULL as nothing.

    ``parts`` alternates plain strings (labels) and Columns.  Decimals print at
    their declared scale and dates as yyyy-MM-dd, which is Spark's string cast.
    """
    cols = [F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts]
    return F.concat_ws("", *cols)


def mapping_gap_details(account: Column, security: Column, sep: str = "; ") -> Column:
    return labelled("src_account_id=", account, f"{sep}src_security_id=", security)


def duplicate_details(n: Column) -> Column:
    return labelled("target_rows=", n)


def field_details(with_side: bool = True) -> Column:
    """Diagnostic text of a legacy-id pair: expected and actual values per field."""
    s, t = (lambda c: F.col("s_" + c)), (lambda c: F.col("t_" + c))
    parts = [
        "exp_account_id=", F.col("exp_account_id"), ", tgt_account_id=", t("account_id"),
        "; exp_security_id=", F.col("exp_security_id"), ", tgt_security_id=", t("security_id"),
    ]
    if with_side:
        parts += ["; src_side=", s("side"), ", tgt_side=", t("side")]
    parts += [
        "; src_qty=", s("quantity"), ", tgt_qty=", t("quantity"),
        "; src_price=", s("price"), ", tgt_price=", t("price"),
        "; src_gross=", s("gross_amount"), ", tgt_gross=", t("gross_amount"),
        "; src_td=", s("trade_date"), ", tgt_td=", t("trade_date"),
        "; src_sd=", s("settle_date"), ", tgt_sd=", t("settle_date"),
    ]
    return labelled(*parts)


def norm_status(c: Column) -> Column:
    """Free-text status compared after trimming blanks and upper-casing."""
    return F.upper(F.trim(c))


def has_text(c: Column) -> Column:
    """True when the value is non-NULL and holds a non-blank character."""
    return F.coalesce(F.length(F.trim(c)) > 0, F.lit(False))


def is_blank_id(c: Column) -> Column:
    """A blank id is NULL or exactly the empty string; blanks-only is not blank."""
    return c.isNull() | (c == "")

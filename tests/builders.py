"""Small made-up trade tables for tests (all rows are invented)."""

import datetime as dt
from decimal import Decimal

from tieout import schemas

D = dt.date
BASE = dict(trade_date=D(2026, 1, 15), settle_date=D(2026, 1, 17), account_id="ACCT_A", security_id="SEC_1",
            side="BUY", quantity=Decimal("10"), price=Decimal("50"), gross_amount=Decimal("500"), currency="USD",
            trader="TRDR1", status="CONFIRMED", created_ts=dt.datetime(2026, 1, 15, 10, 0),
            extract_date=D(2026, 1, 15))
TARGET_BASE = dict(BASE, account_id="TGT_ACCT_100", security_id="TGT_SEC_001")


def _dec(v, scale):
    return None if v is None else Decimal(v).quantize(Decimal(1).scaleb(-scale))


def _row(schema, d):
    vals = []
    for f in schema.fields:
        v = d.get(f.name)
        if f.name == "quantity":
            v = _dec(v, 6)
        elif f.name == "price":
            v = _dec(v, 10)
        elif f.name == "gross_amount":
            v = _dec(v, 2)
        vals.append(v)
    return tuple(vals)


def source_df(spark, rows):
    return spark.createDataFrame([_row(schemas.SOURCE_TRADES, dict(BASE, **r)) for r in rows], schemas.SOURCE_TRADES)


def target_df(spark, rows):
    return spark.createDataFrame([_row(schemas.TARGET_TRADES, dict(TARGET_BASE, **r)) for r in rows],
                                 schemas.TARGET_TRADES)


def maps(spark, accounts=None, securities=None):
    accounts = accounts or [("ACCT_A", "TGT_ACCT_100"), ("ACCT_B", "TGT_ACCT_200")]
    securities = securities or [("SEC_1", "TGT_SEC_001"), ("SEC_2", "TGT_SEC_002")]
    return (spark.createDataFrame(accounts, schemas.ACCOUNT_MAP),
            spark.createDataFrame(securities, schemas.SECURITY_MAP))


TAXONOMY = [
    ("MISSING_IN_TARGET", "HIGH", "Tech", "Source trade not found in target"),
    ("NO_LEGACY_ID", "MED", "Tech", "Target trade has no legacy id"),
    ("DUP_LEGACY_ID", "HIGH", "Tech", "Legacy id on more than one target trade"),
    ("MAP_MISSING_ACCT", "HIGH", "Data", "Account mapping missing or wrong"),
    ("MAP_MISSING_SEC", "HIGH", "Data", "Security mapping missing or wrong"),
    ("MISMATCH_SIDE", "MED", "Ops", "Side differs"),
    ("MISMATCH_QTY", "HIGH", "Ops", "Quantity differs"),
    ("MISMATCH_PRICE", "MED", "Ops", "Price differs beyond tolerance"),
    ("MISMATCH_GROSS", "MED", "Ops", "Gross amount differs beyond tolerance"),
    ("MISMATCH_DATES", "LOW", "Ops", "Trade or settle date differs"),
]


def taxonomy(spark):
    return spark.createDataFrame(TAXONOMY, schemas.BREAK_TAXONOMY)

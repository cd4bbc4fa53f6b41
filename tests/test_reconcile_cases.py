"""The reconciliation rules on small made-up cases, one pair per case."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from tieout.config import COMPACT, STANDARD
from tieout.plans import reconcile as R

from .builders import D, maps, source_df, target_df

# Each case: source changes (or None when absent), list of target changes,
# standard codes, compact codes.
CASES = {
    "B1": ({}, [{}], [], []),
    "B2": ({}, [], ["MISSING_IN_TARGET"], ["MISSING_IN_TARGET"]),
    "B3": ({}, [dict(side="SELL", quantity="11")], ["MISMATCH_SIDE"], ["MISMATCH_QTY"]),
    "B4": ({}, [dict(quantity="10.000001", price="51")], ["MISMATCH_QTY"], ["MISMATCH_QTY"]),
    "B5": (dict(account_id="UNKNOWN", security_id="UNKNOWN"), [{}], ["MAP_MISSING_ACCT"], ["MAP_MISSING_ACCT"]),
    "B6": ({}, [dict(account_id="UNKNOWN", security_id="UNKNOWN")], ["MAP_MISSING_ACCT"], ["MAP_MISSING_ACCT"]),
    "B7": ({}, [dict(security_id="UNKNOWN", side="SELL")], ["MAP_MISSING_SEC"], ["MAP_MISSING_SEC"]),
    "B8": ({}, [dict(price=None, gross_amount=None, settle_date=None)], [], []),
    "B9": (dict(security_id="UNKNOWN"), [dict(quantity="11")], ["MAP_MISSING_SEC", "MISMATCH_QTY"],
           ["MAP_MISSING_SEC", "MISMATCH_QTY"]),
    "B10": ({}, [dict(trade_date=D(2026, 1, 16), settle_date=None)], ["MISMATCH_DATES"], ["MISMATCH_DATES"]),
    "B11": ({}, [dict(price="50.0001", gross_amount="499.00")], [], []),
    "B12": ({}, [dict(price="50.0001000001", gross_amount="600")], ["MISMATCH_PRICE"], ["MISMATCH_PRICE"]),
    "B13": ({}, [dict(gross_amount="498.99", settle_date=D(2026, 1, 18))], ["MISMATCH_GROSS"], ["MISMATCH_GROSS"]),
    "B14": (dict(trade_date=D(2026, 1, 1)), [dict(trade_date=D(2026, 1, 31))], ["MISMATCH_DATES"],
            ["MISMATCH_DATES"]),
    "B15": ({}, [dict(trade_date=D(2026, 2, 1))], ["MISSING_IN_TARGET"], ["MISSING_IN_TARGET"]),
    "B16": ({}, [{}, dict(trade_date=D(2026, 2, 1))], [], []),
    "B17": (dict(account_id="UNKNOWN"), [], ["MAP_MISSING_ACCT", "MISSING_IN_TARGET"],
            ["MAP_MISSING_ACCT", "MISSING_IN_TARGET"]),
    "B18": (dict(account_id="UNKNOWN"), [dict(quantity="11"), dict(quantity="12")],
            ["MAP_MISSING_ACCT", "DUP_LEGACY_ID", "MISMATCH_QTY", "MISMATCH_QTY"],
            ["MAP_MISSING_ACCT", "DUP_LEGACY_ID", "MISMATCH_QTY", "MISMATCH_QTY"]),
    "B19": ({}, [dict(legacy_trade_id=None)], ["MISSING_IN_TARGET", "NO_LEGACY_ID"], ["MISSING_IN_TARGET"]),
    "B20": (None, [dict(legacy_trade_id=""), dict(legacy_trade_id="")], ["NO_LEGACY_ID", "NO_LEGACY_ID"], []),
    "B21": ({}, [dict(legacy_trade_id=" ")], ["MISSING_IN_TARGET"], ["MISSING_IN_TARGET"]),
    "B23": (dict(trade_date=D(2025, 12, 31)), [{}], [], []),
    "B24": (None, [{}, {}], ["DUP_LEGACY_ID"], ["DUP_LEGACY_ID"]),
    "B25": ({}, [dict(currency="EUR", status="NEW")], [], []),
    "B26": (dict(status="CANCELLED"), [], ["MISSING_IN_TARGET"], ["MISSING_IN_TARGET"]),
    "B27": ({}, [dict(price="0")], ["MISMATCH_PRICE"], ["MISMATCH_PRICE"]),
}


def _tables(spark):
    src, tgt = [], []
    for case, (s, ts, _, _) in CASES.items():
        if s is not None:
            src.append(dict(s, source_trade_id=case))
        for i, t in enumerate(ts):
            row = dict(target_trade_id=f"{case}-T{i}", legacy_trade_id=case)
            row.update(t)
            tgt.append(row)
    am, sm = maps(spark)
    return source_df(spark, src), target_df(spark, tgt), am, sm


def _case_of(row):
    ident = row.source_trade_id or row.target_trade_id
    return ident.split("-")[0]


@pytest.mark.parametrize("cfg,pos", [(STANDARD, 2), (COMPACT, 3)])
def test_cases(spark, cfg, pos):
    src, tgt, am, sm = _tables(spark)
    got = {}
    for r in R.reconcile(src, tgt, am, sm, cfg).collect():
        got.setdefault(_case_of(r), Counter())[r.break_code] += 1
    for case, spec in CASES.items():
        assert got.get(case, Counter()) == Counter(spec[pos]), case


def test_fused_plan_equals_plain_union(spark):
    src, tgt, am, sm = _tables(spark)
    for cfg in (STANDARD, COMPACT):
        a = Counter(tuple(r) for r in R.reconcile(src, tgt, am, sm, cfg).collect())
        b = Counter(tuple(r) for r in R.reconcile_union(src, tgt, am, sm, cfg).collect())
        assert a == b


def test_details_text(spark):
    src, tgt, am, sm = _tables(spark)
    rows = {r.source_trade_id or r.target_trade_id: r for r in R.reconcile(src, tgt, am, sm).collect()}
    assert rows["B10"].details.endswith("src_sd=2026-01-17, tgt_sd=")
    assert "tgt_price=0.0000000000" in rows["B27"].details
    assert rows["B5"].details == "src_account_id=UNKNOWN; src_security_id=UNKNOWN"
    compact = {r.source_trade_id: r for r in R.reconcile(src, tgt, am, sm, COMPACT).collect()
               if r.break_code.startswith("MAP") and r.target_trade_id is None}
    assert compact["B5"].details == "src_account_id=UNKNOWN, src_security_id=UNKNOWN"


def test_demo_single_break(spark):
    # The three-trade demo: only T3 is wrong (quantity 150 against 149).
    am, sm = maps(spark, securities=[("CUSIP123", "TGT_SEC_001"), ("CUSIP456", "TGT_SEC_002")])
    T = dt.datetime
    src = source_df(spark, [
        dict(source_trade_id="T1", trade_date=D(2026, 1, 5), settle_date=D(2026, 1, 7), account_id="ACCT_A",
             security_id="CUSIP123", quantity="100", price="99.125", gross_amount="9912.50",
             created_ts=T(2026, 1, 5, 10, 0)),
        dict(source_trade_id="T2", trade_date=D(2026, 1, 5), settle_date=D(2026, 1, 7), account_id="ACCT_A",
             security_id="CUSIP456", side="SELL", quantity="200", price="101.50", gross_amount="20300.00",
             trader="TRDR2"),
        dict(source_trade_id="T3", trade_date=D(2026, 1, 6), settle_date=D(2026, 1, 8), account_id="ACCT_B",
             security_id="CUSIP123", quantity="150", price="99.125", gross_amount="14868.75"),
    ])
    tgt = target_df(spark, [
        dict(target_trade_id="A100", legacy_trade_id="T1", trade_date=D(2026, 1, 5), settle_date=D(2026, 1, 7),
             account_id="TGT_ACCT_100", security_id="TGT_SEC_001", quantity="100", price="99.125",
             gross_amount="9912.50"),
        dict(target_trade_id="A200", legacy_trade_id="T2", trade_date=D(2026, 1, 5), settle_date=D(2026, 1, 7),
             account_id="TGT_ACCT_100", security_id="TGT_SEC_002", side="SELL", quantity="200", price="101.50",
             gross_amount="20300.00", trader="TRDR2"),
        dict(target_trade_id="A300", legacy_trade_id="T3", trade_date=D(2026, 1, 6), settle_date=D(2026, 1, 8),
             account_id="TGT_ACCT_200", security_id="TGT_SEC_001", quantity="149", price="99.125",
             gross_amount="14769.63"),
    ])
    rows = R.reconcile(src, tgt, am, sm).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.break_code, r.source_trade_id, r.target_trade_id) == ("MISMATCH_QTY", "T3", "A300")
    assert r.details == (
        "exp_account_id=TGT_ACCT_200, tgt_account_id=TGT_ACCT_200; exp_security_id=TGT_SEC_001, "
        "tgt_security_id=TGT_SEC_001; src_side=BUY, tgt_side=BUY; src_qty=150.000000, tgt_qty=149.000000; "
        "src_price=99.1250000000, tgt_price=99.1250000000; src_gross=14868.75, tgt_gross=14769.63; "
        "src_td=2026-01-06, tgt_td=2026-01-06; src_sd=2026-01-08, tgt_sd=2026-01-08")


def test_blank_ids_never_pair(spark):
    am, sm = maps(spark)
    src = source_df(spark, [dict(source_trade_id="")])
    tgt = target_df(spark, [dict(target_trade_id="X", legacy_trade_id="")])
    codes = sorted(r.break_code for r in R.reconcile(src, tgt, am, sm).collect())
    assert codes == ["MISSING_IN_TARGET", "NO_LEGACY_ID"]


def test_quantity_tolerance_and_currency_rule(spark):
    from tieout import schemas
    am, sm = maps(spark)
    src = source_df(spark, [dict(source_trade_id="Q1"), dict(source_trade_id="Q2"), dict(source_trade_id="C1")])
    tgt = target_df(spark, [dict(target_trade_id="tq1", legacy_trade_id="Q1", quantity="10.4"),
                            dict(target_trade_id="tq2", legacy_trade_id="Q2", quantity="10.6"),
                            dict(target_trade_id="tc1", legacy_trade_id="C1", currency=None)])
    rules = spark.createDataFrame([("SEC_1", Decimal("0.5"), "lot rounding"), ("SEC_1", None, "blank"),
                                   ("SEC_1", Decimal("0.9"), "looser")], schemas.QUANTITY_RULES)
    cfg = STANDARD.with_(currency_check=True)
    got = sorted((r.source_trade_id, r.break_code) for r in R.reconcile(src, tgt, am, sm, cfg, rules).collect())
    assert got == [("C1", "MISMATCH_CURRENCY"), ("Q2", "MISMATCH_QTY")]

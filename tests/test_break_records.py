"""Break dossiers, gaps of the source extract and the custodian's statement, on made-up rows worked out by hand."""

import datetime as dt
from decimal import Decimal

from tieout import schemas
from tieout.plans.custody import custodian_settlement
from tieout.plans.dossier import break_dossier
from tieout.plans.source_gaps import extract_gaps

from .builders import source_df, target_df, taxonomy

T = dt.datetime


def test_a_dossier_follows_a_break_through_all_runs(spark):
    register = spark.createDataFrame([
        (1, "MISMATCH_QTY", "TRADE", "S1", None, T(2026, 2, 1), "OPEN", "first"),
        (5, "MISMATCH_QTY", "TRADE", "S1", None, T(2026, 2, 3), "OPEN", "again"),
        (6, "OTHER", "TRADE", None, "T1", T(2026, 2, 3), "OPEN", None)], schemas.RECON_BREAKS)
    event = (10, 1, T(2026, 2, 2), "CLOSED", "ann")
    events = spark.createDataFrame([event, event, (11, 99, T(2026, 2, 2), "CLOSED", "bob")], schemas.BREAK_STATUS_EVENTS)
    evidence = spark.createDataFrame([(20, 5, "RETEST", "", T(2026, 2, 2))], schemas.BREAK_EVIDENCE)
    waivers = spark.createDataFrame([(30, 1, None, "REF", None, "late")], schemas.BREAK_WAIVERS)
    rows = {r.break_id: r for r in break_dossier(register, taxonomy(spark), events, evidence, waivers).collect()}
    assert set(rows) == {5, 6} and (rows[5].severity, rows[6].severity, rows[6].owner_team) == ("HIGH", None, None)
    assert [tuple(e) for e in rows[5].timeline] == [
        (T(2026, 2, 1), "DETECTED", 1, None, "OPEN", "first"), (T(2026, 2, 2), "EVIDENCE", 20, None, "RETEST", ""),
        (T(2026, 2, 2), "STATUS", 10, "ann", "CLOSED", None), (T(2026, 2, 3), "DETECTED", 5, None, "OPEN", "again"),
        (None, "WAIVER", 30, None, "REF", "late")]


def test_gaps_are_trades_that_only_other_records_name(spark):
    target = dict(target_trade_id="T1", legacy_trade_id=" s9 ", trade_date=dt.date(2026, 1, 5))
    targets = target_df(spark, [target, target, dict(target_trade_id="T2", legacy_trade_id="S9"),
                                dict(target_trade_id="T3", legacy_trade_id="S1 "), dict(target_trade_id="T4", legacy_trade_id="  ")])
    allocations = spark.createDataFrame([(1, "S9"), (1, "S9"), (2, "s8"), (3, None)], "allocation_id long, block_trade_id string")
    register = spark.createDataFrame([(1, "X", "TRADE", "S8", None, T(2026, 2, 1), "OPEN", None)], schemas.RECON_BREAKS)
    exclusions = spark.createDataFrame([("S7", "TEST", None, T(2026, 1, 1)), ("s1", "TEST", None, T(2026, 1, 1))], schemas.TRADE_EXCLUSIONS)
    gaps = lambda *ids: {r.trade_id: tuple(r)[1:] for r in extract_gaps(
        source_df(spark, [dict(source_trade_id=i) for i in ids]), targets, allocations, register, exclusions).collect()}
    assert gaps("S1") == {"S9": (2, 1, 0, False, dt.date(2026, 1, 5)), "S8": (0, 1, 1, False, None), "S7": (0, 0, 0, True, None)}
    assert gaps("s1", "S7", "S8 ", "S9") == {}


def test_each_settlement_gets_the_first_status_that_holds(spark):
    trades = target_df(spark, [dict(target_trade_id=f"T{i}", legacy_trade_id=None) for i in range(6)]
                       + [dict(target_trade_id="T0", legacy_trade_id=None), dict(target_trade_id="T9", legacy_trade_id=None, settle_date=None)])
    day, late = dt.date(2026, 1, 17), dt.date(2026, 1, 18)
    lines = [("T0", day, "4", "200"), ("T0", day, "6", "301"), ("T1", late, "10", "500"), ("T2", late, "10", "501.01"),
             ("T3", late, "9", "600"), ("XT4", day, "10", "500"), ("T9", day, "10", "500")]
    statement = spark.createDataFrame([(r, d, Decimal(q), Decimal(c)) for r, d, q, c in lines],
                                      "reference string, settle_date date, quantity decimal(20,6), cash decimal(20,2)")
    rows = {r.reference: r for r in custodian_settlement(trades, statement).collect()}
    assert {k: r.status for k, r in rows.items()} == {
        "T0": "SETTLED", "T1": "LATE", "T2": "MISMATCH_CASH", "T3": "MISMATCH_QTY", "T4": "UNSETTLED", "T5": "UNSETTLED",
        "XT4": "UNKNOWN_REFERENCE", "T9": "UNKNOWN_REFERENCE"}
    assert (rows["T0"].settled_quantity, rows["T0"].settled_cash, rows["T5"].settled_cash, rows["T5"].last_settled) == (10, 501, 0, None)

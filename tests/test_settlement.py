"""Business-day lags, the settlement-cycle check and the price tie-out against direct recounts."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from tieout.functions.calendar import business_days_between
from tieout.plans import settlement

from .builders import D, source_df, target_df


def _weekdays(a, b):
    if b >= a:
        return sum(1 for i in range(1, (b - a).days + 1) if (a + dt.timedelta(days=i)).weekday() < 5)
    return -_weekdays(b, a)


def test_business_days_equal_a_day_by_day_count(spark):
    pairs = [(D(1969, 12, 25) + dt.timedelta(days=i), D(1969, 12, 25) + dt.timedelta(days=i + k))
             for i in range(0, 30, 3) for k in range(-9, 12)]
    pairs += [(D(2026, 1, 30), D(2026, 2, 3)), (D(2026, 1, 31), D(2026, 2, 1)), (D(2100, 3, 1), D(1999, 7, 4))]
    df = spark.createDataFrame(pairs, "a date, b date")
    got = {(r.a, r.b): r.n for r in df.select("a", "b", business_days_between(F.col("a"), F.col("b")).alias("n"))
           .collect()}
    assert got == {(a, b): _weekdays(a, b) for a, b in pairs}
    assert got[(D(2026, 1, 30), D(2026, 2, 3))] == 2


def test_cycle_check_equals_brute_force(spark):
    fri, mon = D(2026, 1, 16), D(2026, 1, 12)
    src_rows = [
        dict(source_trade_id="S1", trade_date=fri, settle_date=D(2026, 1, 20), currency="USD"),   # T+2 over a weekend
        dict(source_trade_id="S2", trade_date=mon, settle_date=D(2026, 1, 14), currency="USD"),
        dict(source_trade_id="S9", trade_date=mon, settle_date=D(2026, 1, 14), currency="USD"),
        dict(source_trade_id="S3", trade_date=mon, settle_date=D(2026, 1, 13), currency="USD"),   # T+1: off
        dict(source_trade_id="S3", trade_date=mon, settle_date=D(2026, 1, 13), currency="USD"),   # repeated row
        dict(source_trade_id="S4", trade_date=mon, settle_date=D(2026, 1, 13), currency="EUR"),
        dict(source_trade_id="S5", trade_date=mon, settle_date=D(2026, 1, 14), currency="EUR"),   # tie: T+1 wins
        dict(source_trade_id="S6", trade_date=mon, settle_date=None, currency="USD"),             # no settle date
        dict(source_trade_id="S7", trade_date=mon, settle_date=D(2026, 1, 12), currency=None),
        dict(source_trade_id="S8", trade_date=D(2026, 2, 2), settle_date=D(2026, 2, 9), currency="USD"),  # out of window
    ]
    tgt_rows = [
        dict(target_trade_id="T1", legacy_trade_id="S1", trade_date=fri, settle_date=D(2026, 1, 19), currency="USD"),
        dict(target_trade_id="T1", legacy_trade_id="S1", trade_date=fri, settle_date=D(2026, 1, 19), currency="USD"),
        dict(target_trade_id="T2", legacy_trade_id="S2", trade_date=mon, settle_date=D(2026, 1, 14), currency="USD"),
        dict(target_trade_id="T3", legacy_trade_id=None, trade_date=mon, settle_date=D(2026, 1, 14), currency="JPY"),
        dict(target_trade_id="T4", legacy_trade_id="S7", trade_date=mon, settle_date=D(2026, 1, 13), currency=None),
    ]
    src, tgt = source_df(spark, src_rows), target_df(spark, tgt_rows)
    got = Counter(tuple(r) for r in settlement.settlement_cycle_check(src, tgt).collect())

    def in_window(r):
        return D(2026, 1, 1) <= r["trade_date"] <= D(2026, 1, 31) and r["settle_date"] is not None

    lags = Counter()
    for r in filter(in_window, src_rows):
        lags[(r["currency"], _weekdays(r["trade_date"], r["settle_date"]))] += 1
    cycle = {}
    for (cur, lag), n in lags.items():
        best = cycle.get(cur)
        if best is None or (n, -lag) > (lags[(cur, best)], -best):
            cycle[cur] = lag
    want = set()
    for system, rows, key in (("SOURCE", src_rows, "source_trade_id"), ("TARGET", tgt_rows, "target_trade_id")):
        for r in filter(in_window, rows):
            lag = _weekdays(r["trade_date"], r["settle_date"])
            std = cycle.get(r["currency"])
            if lag != std:
                want.add((system, r[key], r["currency"], r["trade_date"], r["settle_date"], lag, std))
    assert got == Counter(want)
    assert ("TARGET", "T1", "USD", fri, D(2026, 1, 19), 1, 2) in got
    assert ("SOURCE", "S4", "EUR", mon, D(2026, 1, 13), 1, 1) not in got


def test_price_tieout_equals_brute_force(spark):
    import datetime as dt
    from decimal import Decimal

    from tieout.plans import tieouts

    from .builders import maps

    d1, d2 = D(2026, 1, 12), D(2026, 1, 13)
    src_rows = [
        dict(source_trade_id="S1", trade_date=d1, price="50", quantity="10"),
        dict(source_trade_id="S2", trade_date=d1, price="50.00005", quantity="5"),
        dict(source_trade_id="S3", trade_date=d1, price="49", created_ts=dt.datetime(2026, 1, 12, 9)),
        dict(source_trade_id="S3", trade_date=d1, price="51", created_ts=dt.datetime(2026, 1, 12, 10)),  # replay wins
        dict(source_trade_id="S4", trade_date=d2, price=None),                                           # unpriced
        dict(source_trade_id="S5", trade_date=d2, security_id="SEC_9", price="7"),                       # unmapped
        dict(source_trade_id="S6", trade_date=d2, security_id="SEC_2", price="20"),
    ]
    tgt_rows = [
        dict(target_trade_id="T1", legacy_trade_id="S1", trade_date=d1, price="50", quantity="10"),
        dict(target_trade_id="T2", legacy_trade_id="S2", trade_date=d1, price="50", quantity="5"),
        dict(target_trade_id="T3", legacy_trade_id="S3", trade_date=d1, price="51.0002"),
        dict(target_trade_id="T3", legacy_trade_id="S3", trade_date=d1, price="51.0002"),               # copy
        dict(target_trade_id="T6", legacy_trade_id="S6", trade_date=d2, security_id="TGT_SEC_002", price="20"),
        dict(target_trade_id="T7", legacy_trade_id=None, trade_date=d2, security_id="TGT_SEC_002", price="20"),
        dict(target_trade_id="T8", legacy_trade_id=None, trade_date=d2, security_id="TGT_SEC_777", price="3"),
    ]
    src, tgt = source_df(spark, src_rows), target_df(spark, tgt_rows)
    _, sm = maps(spark)
    got = {(r.trade_date, r.security_id): r.status for r in tieouts.price_tieout(src, tgt, sm).collect()}

    secmap = {"SEC_1": "TGT_SEC_001", "SEC_2": "TGT_SEC_002"}
    latest = {}
    for r in src_rows:
        r = {"security_id": "SEC_1", "created_ts": dt.datetime(2026, 1, 15, 10), **r}
        if r["source_trade_id"] not in latest or r["created_ts"] > latest[r["source_trade_id"]]["created_ts"]:
            latest[r["source_trade_id"]] = r
    side = {"l": {}, "r": {}}
    for r in latest.values():
        if r["price"] is not None:
            side["l"].setdefault((r["trade_date"], secmap.get(r["security_id"], r["security_id"])), []).append(Decimal(r["price"]))
    for r in {r["target_trade_id"]: r for r in tgt_rows}.values():
        side["r"].setdefault((r["trade_date"], r.get("security_id", "TGT_SEC_001")), []).append(Decimal(r["price"]))
    tol = Decimal("0.0001")
    want = {}
    for k in set(side["l"]) | set(side["r"]):
        a, b = side["l"].get(k), side["r"].get(k)
        if k[1] == "SEC_9":
            want[k] = "UNMAPPED"
        elif b is None:
            want[k] = "NO_TARGET_PRICES"
        elif a is None:
            want[k] = "NO_SOURCE_PRICES"
        elif abs(min(a) - min(b)) > tol or abs(max(a) - max(b)) > tol:
            want[k] = "PRICE_RANGE_DIFF"
        elif len(a) != len(b):
            want[k] = "COUNT_DIFF"
        else:
            want[k] = "MATCHED"
    assert got == want
    assert got[(d1, "TGT_SEC_001")] == "PRICE_RANGE_DIFF" and got[(d2, "TGT_SEC_002")] == "COUNT_DIFF"

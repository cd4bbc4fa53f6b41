"""Laws of the reconciliation, checked on generated and real inputs."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tieout.config import STANDARD
from tieout.plans import reconcile as R
from tieout.sources.tables import Tables

from .builders import maps, source_df, target_df
from .conftest import data_dir

trade = st.fixed_dictionaries({
    "trade_date": st.dates(dt.date(2025, 12, 25), dt.date(2026, 2, 5)),
    "account_id": st.sampled_from(["ACCT_A", "ACCT_B"]),
    "security_id": st.sampled_from(["SEC_1", "SEC_2"]),
    "side": st.sampled_from(["BUY", "SELL", "buy"]),
    "quantity": st.decimals(0, 1000, places=2),
    "price": st.one_of(st.none(), st.decimals(1, 200, places=4)),
    "gross_amount": st.one_of(st.none(), st.decimals(0, 100000, places=2)),
})
ACCT = {"ACCT_A": "TGT_ACCT_100", "ACCT_B": "TGT_ACCT_200"}
SEC = {"SEC_1": "TGT_SEC_001", "SEC_2": "TGT_SEC_002"}
SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(trade, min_size=1, max_size=12))
def test_faithful_copy_has_no_breaks(spark, trades):
    src = [dict(t, source_trade_id=f"S{i}") for i, t in enumerate(trades)]
    tgt = [dict(t, target_trade_id=f"T{i}", legacy_trade_id=f"S{i}", account_id=ACCT[t["account_id"]],
                security_id=SEC[t["security_id"]]) for i, t in enumerate(trades)]
    am, sm = maps(spark)
    assert R.reconcile(source_df(spark, src), target_df(spark, tgt), am, sm).count() == 0


@SETTINGS
@given(st.lists(trade, min_size=1, max_size=10), st.lists(trade, min_size=1, max_size=10),
       st.decimals(0, Decimal("0.01"), places=4))
def test_wider_tolerance_never_adds_breaks(spark, a, b, extra):
    src = [dict(t, source_trade_id=f"S{i}") for i, t in enumerate(a)]
    tgt = [dict(t, target_trade_id=f"T{i}", legacy_trade_id=f"S{i % 3}", account_id=ACCT[t["account_id"]],
                security_id=SEC[t["security_id"]]) for i, t in enumerate(b)]
    am, sm = maps(spark)
    s, t = source_df(spark, src), target_df(spark, tgt)
    narrow = Counter(tuple(r)[:3] for r in R.reconcile(s, t, am, sm, STANDARD).collect())
    wide_cfg = STANDARD.with_(price_tol=STANDARD.price_tol + extra, gross_tol=STANDARD.gross_tol + extra * 100)
    wide = Counter(tuple(r)[:3] for r in R.reconcile(s, t, am, sm, wide_cfg).collect())
    assert sum(wide.values()) <= sum(narrow.values())
    assert not (Counter(k[0] for k in wide) - Counter(k[0] for k in narrow)).get("MISMATCH_PRICE")


def test_repartitioning_changes_nothing(spark):
    t = Tables(spark, data_dir("odd"))
    base = Counter(tuple(r) for r in R.reconcile(t.source_trades, t.target_trades, t.account_map,
                                                 t.security_map).collect())
    shuffled = Counter(tuple(r) for r in R.reconcile(
        t.source_trades.repartition(13), t.target_trades.repartition(5, "account_id"),
        t.account_map.repartition(3), t.security_map).collect())
    assert base == shuffled

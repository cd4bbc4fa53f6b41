"""Targets converted from an older version of their source trade, on made-up rows."""

import datetime as dt

from tieout.plans.conversions import stale_conversions

from .builders import source_df, target_df

OLD, NEW = dt.datetime(2026, 1, 15, 10), dt.datetime(2026, 1, 16, 10)


def test_only_targets_of_an_older_version_are_stale(spark):
    versions = [dict(source_trade_id=i, created_ts=OLD, price="50") for i in ("S1", "S2", "S3")]
    versions += [dict(source_trade_id=i, created_ts=NEW, price="60", quantity="9") for i in ("S1", "S2", "S3")]
    src = source_df(spark, versions + versions[:1])
    tgt = target_df(spark, [
        dict(target_trade_id="T1", legacy_trade_id="S1", price="50"), dict(target_trade_id="T1", legacy_trade_id="S1", price="50"),
        dict(target_trade_id="T2", legacy_trade_id="S2", price="60", quantity="9"),
        dict(target_trade_id="T3", legacy_trade_id="S3", price="70"), dict(target_trade_id="T4", legacy_trade_id=None),
    ])
    assert [tuple(r) for r in stale_conversions(src, tgt).collect()] == [("T1", "S1", "quantity,price", OLD, NEW)]

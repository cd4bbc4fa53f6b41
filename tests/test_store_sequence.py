"""One store through a whole working day: load, reconcile, report, summarise, sign off."""

import datetime as dt
import os
import tempfile

import pytest

from tieout import schemas
from tieout.plans import jobs
from tieout.sources.csv_extract import write_csv_extract
from tieout.sources.store import LOG_SCHEMA, publish, read as store_read
from tieout.sources.tables import Tables

from .builders import maps, source_df, target_df, taxonomy

RUN = dt.datetime(2026, 2, 13, 18, 0)


def _extracts(spark, accounts=None) -> str:
    """Three made-up trades as delimited text; the third has another quantity in the target."""
    root = tempfile.mkdtemp(prefix="tieout-extracts-")
    a, s = maps(spark, accounts)
    tables = {
        "source_trades": source_df(spark, [dict(source_trade_id=f"T{i}") for i in (1, 2, 3)]),
        "target_trades": target_df(spark, [
            dict(target_trade_id=f"A{i}", legacy_trade_id=f"T{i}", quantity="10" if i < 3 else "11")
            for i in (1, 2, 3)]),
        "account_map": a, "security_map": s, "break_taxonomy": taxonomy(spark),
    }
    for name, rows in tables.items():
        write_csv_extract(rows, f"{root}/{name}.csv")
    return root


def test_every_job_works_on_the_same_store(spark):
    store = tempfile.mkdtemp(prefix="tieout-store-")
    loaded = {r.table_name: r for r in jobs.reload_extracts(spark, _extracts(spark), store).collect()}
    assert loaded["source_trades"].rows_loaded == 3 and loaded["source_trades"].rows_rejected == 0
    assert Tables(spark, store).recon_breaks.count() == 0

    found = jobs.reconcile_trades(spark, store, store, run_ts=RUN).collect()
    assert [(r.break_id, r.break_code, r.source_trade_id) for r in found] == [(1, "MISMATCH_QTY", "T3")]
    for report in (jobs.break_register_report, jobs.open_breaks_aging, jobs.break_summary_ranked):
        assert [r.break_code for r in report(spark, store).collect()] == ["MISMATCH_QTY"]
    assert {r.view_name: r.row_count for r in jobs.publish_views(spark, store).collect()} == {
        "open_breaks": 1, "break_summary": 1}

    for _ in range(2):
        day = jobs.daily_summary_upsert(spark, store, store).collect()
        assert [(r.break_code, r.break_count, r.open_count) for r in day] == [("MISMATCH_QTY", 1, 1)]
    merged = jobs.register_merge(spark, store, store).collect()
    assert [(r.break_id, r.detected_at) for r in merged] == [(1, RUN)]
    for name in ("break_waivers", "trade_exclusions"):
        spark.createDataFrame([], schemas.DECLARED[name]).write.parquet(f"{store}/{name}.parquet")
    assert jobs.signoff_gate(spark, store).count() > 0


def test_strict_load_refuses_bad_inputs_and_keeps_the_stored_ones(spark):
    store = tempfile.mkdtemp(prefix="tieout-strict-")
    jobs.reload_extracts(spark, _extracts(spark), store)
    twice = _extracts(spark, [("ACCT_A", "TGT_ACCT_100"), ("ACCT_A", "TGT_ACCT_200")])
    with pytest.raises(ValueError, match="account_map has 1 bad keys"):
        jobs.reload_extracts(spark, twice, store)
    assert Tables(spark, store).account_map.count() == 2
    assert {r.source_account_id for r in Tables(spark, store).account_map.collect()} == {"ACCT_A", "ACCT_B"}
    report = jobs.reload_extracts(spark, twice, store, strict=False)
    assert report.where("table_name = 'account_map'").first().key_violations == 1


def test_only_sound_rows_are_stored(spark):
    root, store = _extracts(spark), tempfile.mkdtemp(prefix="tieout-sound-")
    # Made-up deliveries: a re-sent trade, a conflicting and an equal repeat of a mapping, and lines that do not fit.
    src = source_df(spark, [dict(source_trade_id="T1"), dict(source_trade_id="T1"), dict(source_trade_id="T2", price=None),
                            dict(source_trade_id="T1", created_ts=dt.datetime(2026, 1, 20), price="7"),
                            dict(source_trade_id="T3", side=None)])
    write_csv_extract(src, f"{root}/source_trades.csv")
    with open(f"{root}/map.csv", "w") as f:
        f.write("target_account_id,source_account_id\nX,A\nX,A\nX,B\nY,B\nX\nX,C,9\n\\N,D\n")
    os.rename(f"{root}/account_map.csv", f"{root}/unused")
    os.rename(f"{root}/map.csv", f"{root}/account_map.csv")
    jobs.load_sound_rows(spark, _extracts(spark), store, strict=True)
    with pytest.raises(ValueError, match="nothing replaced"):
        jobs.load_sound_rows(spark, root, store, strict=True)
    assert Tables(spark, store).source_trades.count() == 3
    found = {(r.table_name, r.outcome): r.row_count for r in jobs.load_sound_rows(spark, root, store).collect()}
    assert found == {
        ("source_trades", "STORED"): 2, ("source_trades", "REPEATED_KEY"): 2, ("source_trades", "NULL_REQUIRED"): 1,
        ("target_trades", "STORED"): 3, ("security_map", "STORED"): 2, ("account_map", "STORED"): 1,
        ("account_map", "REPEATED_KEY"): 3, ("account_map", "FIELD_COUNT"): 2, ("account_map", "NULL_REQUIRED"): 1}
    assert {(r.source_trade_id, r.price) for r in Tables(spark, store).source_trades.collect()} == {("T1", 7), ("T2", None)}
    rejected = store_read(spark, f"{store}/account_map_rejected.parquet").collect()
    assert {r.raw_text.strip() for r in rejected if r.outcome == "FIELD_COUNT"} == {"X", "X,C,9"}


def test_a_whole_run_can_be_repeated(spark):
    root, store = tempfile.mkdtemp(prefix="tieout-root-"), tempfile.mkdtemp(prefix="tieout-run-")
    jobs.reload_extracts(spark, _extracts(spark), root)
    for _ in range(2):
        day = jobs.migration_run(spark, root, store, run_ts=RUN).collect()
        assert [(r.as_of_date, r.break_code, r.break_count) for r in day] == [(jobs.SUMMARY_DATE, "MISMATCH_QTY", 1)]
        assert [r.break_id for r in Tables(spark, store).recon_breaks.collect()] == [1]
    publish(spark, target_df(spark, [dict(target_trade_id=f"A{i}", legacy_trade_id=f"T{i}") for i in (1, 2, 3)]),
            f"{root}/target_trades.parquet")
    assert jobs.migration_run(spark, root, store, run_ts=RUN).count() == 0
    assert spark.table("open_breaks").count() == 0
    assert store_read(spark, f"{store}/completeness_metrics.parquet").count() > 0


def test_a_summary_write_that_stops_leaves_the_old_day(spark, monkeypatch):
    store = tempfile.mkdtemp(prefix="tieout-summary-")
    jobs.reload_extracts(spark, _extracts(spark), store)
    jobs.reconcile_trades(spark, store, store, run_ts=RUN)
    before = jobs.daily_summary_upsert(spark, store, store).collect()
    other = jobs.daily_summary_upsert(spark, store, store, as_of=jobs.SUMMARY_DATE - dt.timedelta(days=1)).collect()
    assert len(before) == 1 and len(other) == 2
    create = type(spark).createDataFrame

    def fail(self, data, schema=None, *args, **kwargs):
        if schema == LOG_SCHEMA:
            raise OSError("stopped before the new version was named")
        return create(self, data, schema, *args, **kwargs)

    monkeypatch.setattr(type(spark), "createDataFrame", fail)
    with pytest.raises(OSError, match="stopped"):
        jobs.daily_summary_upsert(spark, store, store, replace_day=True)
    monkeypatch.undo()
    assert sorted(Tables(spark, store).recon_daily_summary.collect()) == sorted(other)

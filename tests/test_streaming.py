"""Streaming jobs: restart in the middle and still equal the batch result."""

import datetime as dt
import glob
import os
import tempfile
from collections import Counter
from tieout.plans import reconcile as R
from tieout.sources import store
from tieout.streaming.reconcile import StreamingReconciler, tagged

from .builders import D, maps, source_df, target_df


def _deliver(df, folder, day):
    """Land one delivery the way extracts arrive: a folder per extract date."""
    df.drop("extract_date").coalesce(1).write.parquet(os.path.join(folder, f"extract_date={day}"))


def test_reconcile_stream_restart_and_late_rows(spark):
    am, sm = maps(spark)
    land = tempfile.mkdtemp(prefix="tieout-land-")
    state = tempfile.mkdtemp(prefix="tieout-state-")
    src_dir, tgt_dir = os.path.join(land, "src"), os.path.join(land, "tgt")
    # Day 1: two source trades, one target; S2 is missing for now.
    _deliver(source_df(spark, [dict(source_trade_id="S1"), dict(source_trade_id="S2")]), src_dir, "2026-01-15")
    _deliver(target_df(spark, [dict(target_trade_id="T1", legacy_trade_id="S1")]), tgt_dir, "2026-01-15")
    rec = StreamingReconciler(spark, state, am, sm)
    first = Counter(r.break_code for r in rec.run(src_dir, tgt_dir, max_files_per_trigger=1).collect())
    assert first == Counter({"MISSING_IN_TARGET": 1})
    # Day 2 (after a stop): S2 arrives late, S1 gets a second target (duplicate).
    _deliver(target_df(spark, [dict(target_trade_id="T2", legacy_trade_id="S2"),
                               dict(target_trade_id="T1b", legacy_trade_id="S1", quantity="11"),
                               dict(target_trade_id="T9", legacy_trade_id=None)]), tgt_dir, "2026-01-16")
    rec2 = StreamingReconciler(spark, state, am, sm)
    final = Counter(tuple(r) for r in rec2.run(src_dir, tgt_dir, max_files_per_trigger=1).collect())
    src = spark.read.parquet(src_dir)
    tgt = spark.read.parquet(tgt_dir)
    batch = Counter(tuple(r) for r in R.reconcile(src, tgt, am, sm).collect())
    assert final == batch
    assert {k[0] for k in final} == {"DUP_LEGACY_ID", "MISMATCH_QTY", "NO_LEGACY_ID"}
    # Running again with no new input changes nothing.
    again = Counter(tuple(r) for r in StreamingReconciler(spark, state, am, sm).run(src_dir, tgt_dir).collect())
    assert again == batch
    assert Counter(tuple(r)[1:-1] for r in store.read(spark, f"{state}/register").collect()) == batch


def test_register_table_takes_in_results_and_reads_only_newer_ones(spark):
    am, sm = maps(spark)
    state = tempfile.mkdtemp(prefix="tieout-state-")
    rec = StreamingReconciler(spark, state, am, sm, register_every=2)
    none = dict(src=source_df(spark, []), tgt=target_df(spark, []))
    deliveries = [dict(none, src=source_df(spark, [dict(source_trade_id=f"S{i}") for i in range(3)])),
                  dict(none, tgt=target_df(spark, [dict(target_trade_id="T0", legacy_trade_id="S0"),
                                                   dict(target_trade_id="T9", legacy_trade_id="")])),
                  dict(none, tgt=target_df(spark, [dict(target_trade_id="T1", legacy_trade_id="S1")]))]
    for batch_id, d in enumerate(deliveries):
        rec.process(tagged(**d), batch_id)
    stored = store.read(spark, f"{state}/register")
    found = lambda rows: sorted((r.break_code, r.source_trade_id, r.target_trade_id) for r in rows.collect())
    blank = ("NO_LEGACY_ID", None, "T9")
    missing = lambda i: ("MISSING_IN_TARGET", f"S{i}", None)
    assert found(stored) == [missing(1), missing(2), blank]
    for name in ("keys", "keyed_breaks", "blank_breaks"):
        for part in glob.glob(f"{state}/{name}/batch_id=[01]/*.parquet"):
            with open(part, "wb") as file:
                file.write(b"damaged on purpose: reading it fails")
    assert found(rec.current_register()) == [missing(2), blank]
    # A batch that is repeated after its results were taken in changes nothing.
    rec.update_register()
    rec.process(tagged(**deliveries[2]), 2)
    rec.update_register()
    assert found(rec.current_register()) == found(store.read(spark, f"{state}/register")) == [missing(2), blank]


def test_a_batch_searches_only_earlier_deliveries(spark, monkeypatch):
    searched, delivered = [], StreamingReconciler.delivered

    def watched(self, *which):
        rows = delivered(self, *which)
        searched.append(rows.count())
        return rows

    monkeypatch.setattr(StreamingReconciler, "delivered", watched)
    rec = StreamingReconciler(spark, tempfile.mkdtemp(prefix="tieout-state-"), *maps(spark))
    rec.process(tagged(source_df(spark, [dict(source_trade_id=f"S{i}") for i in range(3)]), target_df(spark, [])), 0)
    rec.process(tagged(source_df(spark, []), target_df(spark, [dict(target_trade_id="T1", legacy_trade_id="S1")])), 1)
    assert searched == [0, 0, 3, 0]
    assert sorted(r.source_trade_id for r in rec.current_register().collect()) == ["S0", "S2"]

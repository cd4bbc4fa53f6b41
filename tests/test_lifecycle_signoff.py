"""Lifecycle, evidence and the sign-off verdicts on made-up registers."""

import datetime as dt

from tieout import schemas
from tieout.plans import lifecycle, signoff
from tieout.sources.tables import Tables

from .builders import D, maps, source_df, target_df, taxonomy
from .conftest import data_dir

T = dt.datetime


def _reg(spark, rows):
    return spark.createDataFrame(rows, schemas.RECON_BREAKS)


def test_transitions_flag_skips_and_reopen(spark):
    reg = _reg(spark, [(1, "MISMATCH_QTY", "TRADE", "s", "t", T(2026, 2, 1), "OPEN", None)])
    ev = spark.createDataFrame([
        (10, 1, T(2026, 2, 2), "investigation", "a"),
        (11, 1, T(2026, 2, 3), "RETEST", "a"),           # skips REMEDIATION
        (12, 1, T(2026, 2, 3), "RETEST ", "a"),          # same status: not a move
        (13, 1, T(2026, 2, 4), "REMEDIATION", "a"),      # allowed retest failure
        (14, 1, T(2026, 2, 5), "OPEN", "a"),             # reopening
        (14, 1, T(2026, 2, 5), "OPEN", "a"),             # repeated delivery
        (15, 99, T(2026, 2, 5), "CLOSED", "a"),          # unknown break
        (16, 1, T(2026, 2, 6), None, "a"),               # no status
    ], schemas.BREAK_STATUS_EVENTS)
    got = sorted((r.event_id, r.from_status, r.to_status)
                 for r in lifecycle.status_transition_violations(reg, ev).collect())
    assert got == [(11, "INVESTIGATION", "RETEST"), (14, "REMEDIATION", "OPEN")]
    cur = lifecycle.break_lifecycle(reg, ev).first()
    assert (cur.current_status, cur.event_count) == ("OPEN", 5)


def test_evidence_gaps_by_severity(spark):
    reg = _reg(spark, [
        (1, "MISMATCH_QTY", "TRADE", "s1", "t1", T(2026, 2, 1), "CLOSED", None),
        (2, "MISMATCH_PRICE", "TRADE", "s2", "t2", T(2026, 2, 1), " waived", None),
        (3, "MISMATCH_DATES", "TRADE", "s3", "t3", T(2026, 2, 1), "OPEN", None),
    ])
    # Made-up evidence notes.
    ev = spark.createDataFrame([
        (1, 1, "root_cause ", "cause found", T(2026, 2, 2)), (2, 1, "REMEDIATION", "fixed", T(2026, 2, 2)),
        (3, 1, "RETEST", "  ", T(2026, 2, 2)), (4, 2, "RATIONALE", "small", T(2026, 2, 2)),
        (5, 2, "waiver", "approved", T(2026, 2, 2)), (5, 2, "waiver", "approved", T(2026, 2, 2)),
    ], schemas.BREAK_EVIDENCE)
    got = sorted((r.break_id, r.missing_item) for r in lifecycle.evidence_gaps(reg, taxonomy(spark), ev).collect())
    assert got == [(1, "RETEST"), (1, "SIGNOFF_NOTE")]


def _gate(spark, reg_rows, waivers, exclusions, src_rows, tgt_rows, summary_rows):
    am, sm = maps(spark)
    return signoff.signoff_gate(
        source_df(spark, src_rows), target_df(spark, tgt_rows), am, sm, taxonomy(spark), _reg(spark, reg_rows),
        spark.createDataFrame(waivers, schemas.BREAK_WAIVERS),
        spark.createDataFrame(exclusions, schemas.TRADE_EXCLUSIONS),
        spark.createDataFrame(summary_rows, schemas.RECON_DAILY_SUMMARY), as_of=D(2026, 2, 13)).first()


def test_three_verdicts(spark):
    high = (1, "MISMATCH_QTY", "TRADE", "S1", "X1", T(2026, 2, 13), "OPEN", None)
    summary = [(D(2026, 2, 13), "MISMATCH_QTY", "HIGH", "Ops", 1, 1, 0)]
    clean = dict(source_trade_id="S1")
    match = dict(target_trade_id="X1", legacy_trade_id="S1")
    g = _gate(spark, [high], [(1, 1, "boss", "EV-1", None, "ok")], [], [clean], [match], summary)
    assert (g.completeness, g.accuracy, g.governance, g.summary_ties, g.verdict) == \
        ("PASS", "PASS", "PASS_WITH_EXCEPTIONS", True, "APPROVED_WITH_EXCEPTIONS")
    g = _gate(spark, [high], [], [], [clean], [match], summary)
    assert (g.governance, g.verdict) == ("FAIL", "NOT_APPROVED")
    closed = high[:6] + ("CLOSED", None)
    g = _gate(spark, [closed], [], [], [clean], [match], [(D(2026, 2, 13), "MISMATCH_QTY", "HIGH", "Ops", 1, 0, 1)])
    assert g.verdict == "APPROVED"
    g = _gate(spark, [closed], [], [("S2", "TEST", "boss", T(2026, 1, 1))],
              [clean, dict(source_trade_id="S2")], [match], [(D(2026, 2, 13), "MISMATCH_QTY", "HIGH", "Ops", 1, 0, 1)])
    assert (g.completeness, g.verdict) == ("PASS_WITH_EXCEPTIONS", "APPROVED_WITH_EXCEPTIONS")
    g = _gate(spark, [closed], [], [], [clean], [dict(match, quantity="11")],
              [(D(2026, 2, 13), "MISMATCH_QTY", "HIGH", "Ops", 1, 0, 1)])
    assert (g.accuracy, g.verdict) == ("FAIL", "NOT_APPROVED")


def test_previous_status_equals_per_break_lag_across_partitions(spark):
    statuses = ["OPEN", "INVESTIGATION", "REMEDIATION", "RETEST", "CLOSED"]
    rows, eid = [], 0
    # One hot break with most events, spread over many range partitions, and
    # a few small ones; some events share a time and are ordered by id.
    for brk, n in [(1, 400), (2, 3), (3, 1), (4, 7)]:
        for i in range(n):
            eid += 1
            rows.append((eid, brk, T(2026, 2, 1) + dt.timedelta(hours=i // 2), statuses[(i * 7 + brk) % 5], "a"))
    ev = spark.createDataFrame(rows, schemas.BREAK_STATUS_EVENTS)
    got = sorted(tuple(r) for r in lifecycle.previous_status(ev).collect())

    want, last = [], {}
    for event_id, brk, ts, status, _ in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        want.append((brk, event_id, last.get(brk, "OPEN"), status))
        last[brk] = status
    assert got == sorted(want)


def test_the_gate_uses_the_published_match_rate(spark):
    root = data_dir("odd")
    t = Tables(spark, root)
    tables = [t.source_trades, t.target_trades, t.account_map, t.security_map, t.break_taxonomy]
    rate = signoff.accuracy_metrics(*tables).first().economic_match_rate
    rest = [t.recon_breaks, t.break_waivers, t.trade_exclusions, t.recon_daily_summary]
    gates = [signoff.signoff_gate(*tables, *rest, accuracy_target=target) for target in (rate, rate + 1e-9)]
    assert [g.first().accuracy for g in gates] == ["PASS", "FAIL"]
    plan = gates[0]._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") <= 11

"""Physical plans: pushed filters, pruned columns, no Python UDFs, no cartesian products."""

import io
from contextlib import redirect_stdout

import pytest

from tieout.plans import jobs

from .conftest import data_dir

CORE = ["reconcile_breaks", "field_breaks", "reconcile_summary", "top_break_accounts", "position_tieout",
        "accuracy_metrics", "completeness_metrics", "break_lifecycle", "current_break_register",
        "reconcile_with_options", "parallel_run", "fingerprint_match", "break_aging_trend",
        "status_transition_violations", "settlement_cycle_check", "mapping_change_impact", "price_tieout",
        "evidence_gaps", "learned_fallback_matcher"]


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", CORE)
def test_plan_has_no_python_and_no_cartesian(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


def test_window_filter_and_pruning_reach_the_scan(spark):
    text = plan_text(jobs.reconcile_breaks(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(trade_date,2026-01-01)" in text
    assert "LessThanOrEqual(trade_date,2026-01-31)" in text
    src_schema = [line for line in text.splitlines() if line.startswith("ReadSchema: struct<source_trade_id")][0]
    assert "created_ts" not in src_schema and "extract_date" not in src_schema


def test_fused_run_counts_targets_and_has_no_window(spark):
    """The per-source checks read only ids and lookup keys; no window partitions by legacy id."""
    text = plan_text(jobs.reconcile_breaks(spark, data_dir("sf0.001")))
    lines = text.splitlines()
    schemas = [next(x for x in lines[i:] if x.startswith("ReadSchema:")) for i, line in enumerate(lines)
               if line.startswith("Location:") and "source_trades" in line]
    assert len(schemas) == 2
    narrow = [s for s in schemas if "price" not in s]
    assert len(narrow) == 1 and "quantity" not in narrow[0]
    assert "Window " not in text and "HashAggregate" in text

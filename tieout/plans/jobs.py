"""Named jobs over a folder of input tables: ``job(spark, root) -> DataFrame``.

``root`` holds one Parquet dataset per table (``source_trades.parquet`` ...).
Jobs that write (the register, the daily summary, reloaded inputs) write to
a store folder in the same layout, so a store can be the ``root`` of any job;
when none is given they take a fresh folder under the session's shared
checkpoint root.  Fixed run parameters follow the
conversion plan: window January 2026, reporting dates in February 2026.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout import schemas
from tieout.config import COMPACT, STANDARD
from tieout.operators import checks
from tieout.operators.matching import legacy_pairs
from tieout.operators.population import dedupe_replays as _dedupe, eligible_population as _eligible, replay_order
from tieout.plans import (analytics, conversions, custody, dossier, episodes, exposure, lifecycle, options, parallel,
                          register, reports, signoff, source_gaps, tieouts)
from tieout.plans import reconcile as R
from tieout.session import scratch_folder
from tieout.sources import store as tables
from tieout.sources.csv_extract import csv_extract_load, read_lines
from tieout.sources.sorting import sort_lines
from tieout.sources.tables import Tables, conform

AGING_DATE = dt.date(2026, 2, 16)
SUMMARY_DATE = dt.date(2026, 2, 13)
RETEST_BEFORE, RETEST_AFTER = dt.date(2026, 2, 12), dt.date(2026, 2, 13)
MERGE_RUN_TS = dt.datetime(2026, 2, 16, 0, 0, 0)
PARALLEL_DATES = parallel.weekdays(dt.date(2026, 2, 2), dt.date(2026, 2, 13))
LOADED = ["source_trades", "target_trades", "account_map", "security_map", "break_taxonomy"]


def _t(spark, root) -> Tables:
    return Tables(spark, root)


def _core(spark, root):
    t = _t(spark, root)
    return t, t.source_trades, t.target_trades, t.account_map, t.security_map


def _run_ts() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)


# ---- the run and its checks -------------------------------------------------

def reconcile_breaks(spark: SparkSession, root: str) -> DataFrame:
    """The breaks of a standard run, without writing the register."""
    _, s, t, a, m = _core(spark, root)
    return R.reconcile(s, t, a, m, STANDARD)


def reconcile_trades(spark: SparkSession, root: str, store: str | None = None,
                     run_ts: dt.datetime | None = None) -> DataFrame:
    """Standard run; replaces ``store/recon_breaks.parquet`` and returns it as stored."""
    store = store or scratch_folder(spark, "store")
    work = scratch_folder(spark, "run")
    return register.replace_register(spark, reconcile_breaks(spark, root), f"{store}/recon_breaks.parquet",
                                     run_ts or _run_ts(), work)


def reconcile_summary(spark: SparkSession, root: str) -> DataFrame:
    """Ranked (severity, owner, code) counts of a fresh standard run."""
    t = _t(spark, root)
    fresh = reconcile_breaks(spark, root).withColumn("status", F.lit("OPEN"))
    return reports.break_summary_ranked(fresh, t.break_taxonomy)


def mapping_gap_breaks(spark, root):
    _, s, _, a, m = _core(spark, root)
    return R.mapping_gap_breaks(R.looked_up_sources(s, a, m))


def missing_in_target(spark, root):
    _, s, t, a, m = _core(spark, root)
    return R.missing_in_target(R.looked_up_sources(s, a, m), R.targets_in_window(t))


def no_legacy_id_breaks(spark, root):
    return R.no_legacy_id_breaks(R.targets_in_window(_t(spark, root).target_trades))


def duplicate_legacy_ids(spark, root):
    return R.duplicate_legacy_ids(R.targets_in_window(_t(spark, root).target_trades))


def field_breaks(spark, root):
    _, s, t, a, m = _core(spark, root)
    return R.field_breaks(R.looked_up_sources(s, a, m), R.targets_in_window(t))


def raw_field_flags(spark, root):
    _, s, t, a, m = _core(spark, root)
    return R.raw_field_flags(R.looked_up_sources(s, a, m), R.targets_in_window(t))


def _rule_pairs(spark, root, pred):
    """Legacy-id pairs on which one field rule fires, taken on its own (no
    precedence), one row per pair of rows."""
    from tieout.operators import rules
    _, s, t, a, m = _core(spark, root)
    pairs = legacy_pairs(R.looked_up_sources(s, a, m), R.targets_in_window(t))
    return pairs.where(rules.flag(pred)).select(
        F.col("s_source_trade_id").alias("source_trade_id"), F.col("t_target_trade_id").alias("target_trade_id"))


def account_mismatch(spark, root):
    """Pairs whose target account differs from the mapped source account."""
    from tieout.operators import rules
    return _rule_pairs(spark, root, rules.account_diff())


def security_mismatch(spark, root):
    """Pairs whose target security differs from the mapped source security."""
    from tieout.operators import rules
    return _rule_pairs(spark, root, rules.security_diff())


def side_mismatch(spark, root):
    """Pairs whose sides differ, compared exactly."""
    from tieout.operators import rules
    return _rule_pairs(spark, root, rules.side_diff())


def quantity_mismatch(spark, root):
    """Pairs whose quantities differ at all."""
    from tieout.operators import rules
    return _rule_pairs(spark, root, rules.quantity_diff())


def price_mismatch(spark, root):
    """Pairs with both prices present and differing by more than the price tolerance."""
    from tieout.operators import rules
    return _rule_pairs(spark, root, rules.price_diff(STANDARD))


def gross_mismatch(spark, root):
    """Pairs with both gross amounts present and differing by more than the gross tolerance."""
    from tieout.operators import rules
    return _rule_pairs(spark, root, rules.gross_diff(STANDARD))


def date_mismatch(spark, root):
    """Pairs whose trade dates or settle dates differ."""
    from tieout.operators import rules
    return _rule_pairs(spark, root, rules.date_diff())


def normalize_ids(spark, root):
    _, s, _, a, m = _core(spark, root)
    return R.looked_up_sources(s, a, m).select(
        "source_trade_id", "account_id", "security_id", "exp_account_id", "exp_security_id")


def match_by_key(spark, root):
    """In-window pairs whose legacy id is exactly the source id; '' is compared like any other text."""
    t = _t(spark, root)
    targets = R.targets_in_window(t.target_trades).select("target_trade_id", "legacy_trade_id")
    return (R.sources_in_window(t.source_trades).select("source_trade_id")
            .join(targets, F.col("source_trade_id") == F.col("legacy_trade_id"))
            .select("source_trade_id", "target_trade_id"))


def reconcile_trades_compact(spark: SparkSession, root: str, store: str,
                             run_ts: dt.datetime | None = None) -> DataFrame:
    """Compact-profile run appended to ``store/recon_breaks.parquet``; returns the new rows."""
    _, s, t, a, m = _core(spark, root)
    breaks = R.reconcile(s, t, a, m, COMPACT)
    return register.append_register(spark, breaks, f"{store}/recon_breaks.parquet", run_ts or _run_ts(),
                                    scratch_folder(spark, "compact"))


def register_merge(spark: SparkSession, root: str, store: str, run_ts: dt.datetime = MERGE_RUN_TS) -> DataFrame:
    """Merge a fresh standard run into ``store/recon_breaks.parquet`` and store the result.

    The merged register is published as a whole.  A run that stops earlier
    leaves the register as it was, and running it again gives the same result,
    as does merging the same breaks twice.
    """
    path, work = f"{store}/recon_breaks.parquet", scratch_folder(spark, "merge")
    stored = register.read_register(spark, path)
    start = register.max_break_id(stored)
    joined = register.merge_register(stored, reconcile_breaks(spark, root), run_ts, start)
    joined = register.write_and_read(spark, joined, work, "joined")
    tables.publish(spark, register.finish_merge(joined, run_ts, start, work), path)
    return register.read_register(spark, path)


# ---- register reports ---------------------------------------------------------

def break_register_report(spark, root):
    t = _t(spark, root)
    return reports.break_register_report(t.recon_breaks, t.break_taxonomy)


def open_breaks_aging(spark, root):
    t = _t(spark, root)
    return reports.open_breaks_aging(t.recon_breaks, t.break_taxonomy, AGING_DATE)


def enrich_breaks(spark, root):
    """Every register break with the severity and owner of its code, looked up
    at read time; breaks with a code missing from the taxonomy drop out."""
    t = _t(spark, root)
    return reports.enrich_breaks(t.recon_breaks, t.break_taxonomy).select(*reports.REPORT_COLS, "object_type")


def daily_summary(spark, root):
    """Today's snapshot of break counts per code over the whole register,
    labelled with the summary date, before it is merged into the stored history."""
    t = _t(spark, root)
    return reports.daily_summary(t.recon_breaks, t.break_taxonomy, SUMMARY_DATE)


def break_summary_ranked(spark, root):
    t = _t(spark, root)
    return reports.break_summary_ranked(t.recon_breaks, t.break_taxonomy)


def daily_summary_upsert(spark: SparkSession, root: str, store: str, as_of: dt.date = SUMMARY_DATE,
                         replace_day: bool = False) -> DataFrame:
    """Upsert today's counts into ``store/recon_daily_summary.parquet``; returns the table.

    Rows of the day whose code has no breaks any more stay as they are, or go
    with ``replace_day``.  The first run creates the table.  The summary is
    replaced as a whole, so a run that stops half-way leaves the old one.
    """
    t = _t(spark, root)
    path = f"{store}/recon_daily_summary.parquet"
    existing = tables.read(spark, path) if tables.exists(spark, path) else spark.createDataFrame([], schemas.RECON_DAILY_SUMMARY)
    fresh = reports.daily_summary(t.recon_breaks, t.break_taxonomy, as_of)
    of_day = F.col("as_of_date") == F.lit(as_of)
    today = existing.where(of_day).dropDuplicates(["as_of_date", "break_code"])
    merged = fresh if replace_day else reports.upsert_daily_summary(today, fresh)
    rows = conform(existing.where(~of_day).unionByName(merged), schemas.RECON_DAILY_SUMMARY)
    return tables.publish(spark, rows.coalesce(1), path)


def publish_views(spark, root):
    t = _t(spark, root)
    return reports.publish_views(spark, t.path("recon_breaks"), t.path("break_taxonomy"))


def retest_diff(spark, root):
    reg = _t(spark, root).recon_breaks
    return register.retest_diff(register.runs_on(reg, RETEST_BEFORE), register.runs_on(reg, RETEST_AFTER))


def current_break_register(spark, root):
    return register.current_break_register(_t(spark, root).recon_breaks)


def daily_trend(spark, root):
    return reports.daily_trend(_t(spark, root).recon_daily_summary)


def aging_buckets_by_owner(spark, root):
    t = _t(spark, root)
    return reports.aging_buckets_by_owner(t.recon_breaks, t.break_taxonomy, AGING_DATE)


def daily_summary_backfill(spark, root):
    t = _t(spark, root)
    return reports.daily_summary_backfill(t.recon_breaks, t.break_taxonomy)


def summary_register_tieout(spark, root):
    t = _t(spark, root)
    return reports.summary_register_tieout(t.recon_breaks, t.break_taxonomy, t.recon_daily_summary, SUMMARY_DATE)


# ---- load checks ------------------------------------------------------------

def check_foreign_key(spark, root):
    t = _t(spark, root)
    return checks.check_foreign_key(t.recon_breaks, t.break_taxonomy)


def _loaded(spark, root):
    t = _t(spark, root)
    return {n: t.get(n) for n in LOADED}


def check_primary_key(spark, root):
    pk, _ = checks.check_tables(_loaded(spark, root), schemas.KEYS, schemas.REQUIRED)
    return pk


def check_not_null(spark, root):
    _, nn = checks.check_tables(_loaded(spark, root), schemas.KEYS, schemas.REQUIRED)
    return nn


# Required columns counted at reload: the trade ids are keys (checked there).
RELOAD_REQUIRED = {
    "source_trades": ["trade_date", "account_id", "security_id", "side", "quantity"],
    "target_trades": ["trade_date", "account_id", "security_id", "side", "quantity"],
    "account_map": ["target_account_id"],
    "security_map": ["target_security_id"],
    "break_taxonomy": ["break_code", "severity", "owner_team", "description"],
}


def _violations(name: str, rows: DataFrame) -> DataFrame:
    """One row: rows of the table, key values repeated or NULL, rows with a NULL in a required column."""
    key = schemas.KEYS[name]
    kv = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).agg(
        F.count_if(F.col(key).isNull() | (F.col("n") > 1)).alias("key_violations"))
    null_any = F.lit(False)
    for c in RELOAD_REQUIRED[name]:
        null_any = null_any | F.col(c).isNull()
    counts = rows.agg(F.count(F.lit(1)).alias("rows_loaded"), F.count_if(null_any).alias("null_violations"))
    return signoff.one_row_join(counts, kv).select(
        F.lit(name).alias("table_name"), F.col("rows_loaded").cast("long"),
        F.col("key_violations").cast("long"), F.col("null_violations").cast("long"))


def _load(spark: SparkSession, inputs: dict[str, DataFrame], store: str, strict: bool,
          keep_register: bool = False) -> DataFrame:
    if strict:
        report = reduce(DataFrame.unionByName, [_violations(n, df) for n, df in inputs.items()])
        bad = report.where("key_violations > 0 OR null_violations > 0").collect()
        if bad:
            raise ValueError("inputs refused, nothing replaced: " + "; ".join(
                f"{r.table_name} has {r.key_violations} bad keys and {r.null_violations} rows with missing values"
                for r in bad))
    stored = {n: tables.publish(spark, df, f"{store}/{n}.parquet") for n, df in inputs.items()}
    if not keep_register:
        tables.publish(spark, spark.createDataFrame([], schemas.RECON_BREAKS), f"{store}/recon_breaks.parquet")
    return reduce(DataFrame.unionByName, [_violations(n, df) for n, df in stored.items()])


def reload_inputs(spark: SparkSession, root: str, store: str | None = None, strict: bool = False) -> DataFrame:
    """Replace the stored inputs with typed copies, empty the register, report.

    One row per table: rows loaded, key values repeated or NULL, and rows
    with a NULL in a required column.  Reloading the same inputs gives the
    same stored tables.  With ``strict``, inputs with any violation are
    refused before a stored table is replaced.
    """
    return _load(spark, _loaded(spark, root), store or scratch_folder(spark, "store"), strict)


def reload_extracts(spark: SparkSession, root: str, store: str, strict: bool = True,
                    multi_line: bool = False) -> DataFrame:
    """``reload_inputs`` from delimited text: ``root/source_trades.csv`` and so on.

    Adds ``rows_rejected``: lines that do not fit the declared columns and
    types.  They go to ``store/<table>_rejected.parquet`` with their text; with
    ``strict`` any such line refuses the load before a stored table is replaced.
    """
    inputs, rejected = {}, []
    for name in LOADED:
        inputs[name], bad = csv_extract_load(spark, f"{root}/{name}.csv", schemas.DECLARED[name], multi_line)
        bad = tables.publish(spark, bad, f"{store}/{name}_rejected.parquet")
        rejected.append(bad.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows_rejected")))
    rejected = reduce(DataFrame.unionByName, rejected)
    if strict:
        bad = rejected.where("rows_rejected > 0").collect()
        if bad:
            raise ValueError("inputs refused, nothing replaced: " + "; ".join(
                f"{r.rows_rejected} lines of {r.table_name} do not fit its columns" for r in bad))
    return _load(spark, inputs, store, strict).join(rejected, "table_name")


def load_sound_rows(spark: SparkSession, root: str, store: str, strict: bool = False,
                    multi_line: bool = False) -> DataFrame:
    """Store the sound rows of delimited trade extracts and crosswalks; count every delivered row.

    Each stored table is replaced by exactly the rows counted as STORED.  The
    others go to ``store/<table>_rejected.parquet`` with text and reason.  With
    ``strict``, any rejected row refuses the load before a table is replaced.
    Returns ``(table_name, outcome, row_count)``.
    """
    work, sorted_rows, counts = scratch_folder(spark, "load"), {}, []
    for name in LOADED[:4]:
        schema, key = schemas.DECLARED[name], schemas.KEYS[name]
        # Each line is kept typed and as text, which compresses well.
        read_lines(spark, f"{root}/{name}.csv", schema, multi_line).write.option("compression", "zstd").parquet(f"{work}/{name}")
        lines = spark.read.parquet(f"{work}/{name}")
        version = replay_order(schema.names, key) if name == "source_trades" else None
        stored, rejected = sort_lines(lines, schema.names, key, RELOAD_REQUIRED[name],
                                      f"{work}/{name}_shared", version)
        rejected = tables.publish(spark, rejected, f"{store}/{name}_rejected.parquet")
        sorted_rows[name] = stored
        counts.append(rejected.groupBy("outcome").agg(F.sum("row_count").alias("row_count")).select(
            F.lit(name).alias("table_name"), "outcome", "row_count"))
    if strict:
        bad = reduce(DataFrame.unionByName, counts).collect()
        if bad:
            raise ValueError("extracts refused, nothing replaced: " + "; ".join(
                f"{r.table_name} has {r.row_count} rows with {r.outcome}" for r in bad))
    for name, rows in sorted_rows.items():
        kept = tables.publish(spark, rows, f"{store}/{name}.parquet").agg(F.count("*").alias("row_count"))
        counts.append(kept.where("row_count > 0").select(
            F.lit(name).alias("table_name"), F.lit("STORED").alias("outcome"), "row_count"))
    return reduce(DataFrame.unionByName, counts)


def migration_run(spark: SparkSession, root: str, store: str, as_of: dt.date = SUMMARY_DATE,
                  run_ts: dt.datetime | None = None) -> DataFrame:
    """Load, reconcile, summarise and report on one store; returns the stored daily summary.

    The register and the day's summary are replaced, so running it again on the
    same inputs gives the same breaks and figures.  The register before it
    stays readable until the new one is complete.  The views ``open_breaks``
    and ``break_summary`` then show the new register, and the sign-off figures
    are stored as ``store/<figure>.parquet``.
    """
    _load(spark, _loaded(spark, root), store, strict=False, keep_register=True)
    reconcile_trades(spark, store, store, run_ts)
    summary = daily_summary_upsert(spark, store, store, as_of, replace_day=True)
    publish_views(spark, store)
    figures = {"mapping_coverage": mapping_coverage, "completeness_metrics": completeness_metrics,
               "accuracy_metrics": accuracy_metrics, "exception_status": exception_status}
    for name, job in figures.items():
        tables.publish(spark, job(spark, store), f"{store}/{name}.parquet")
    return summary


# ---- options ----------------------------------------------------------------

def reconcile_with_options(spark, root):
    t, s, tg, a, m = _core(spark, root)
    return options.reconcile_with_options(s, tg, a, m, t.trade_exclusions, t.quantity_rules).select(
        "break_code", "source_trade_id", "target_trade_id")


def dedupe_replays(spark, root):
    return _dedupe(_t(spark, root).source_trades)


def eligible_population(spark, root):
    t = _t(spark, root)
    return _eligible(t.source_trades, t.trade_exclusions).select("source_trade_id", "status", "exclusion_reason")


def quantity_rounding_rules(spark, root):
    t, s, tg, a, m = _core(spark, root)
    return options.quantity_rounding_breaks(s, tg, a, m, t.quantity_rules)


def currency_mismatch(spark, root):
    _, s, t, a, m = _core(spark, root)
    return options.currency_mismatch(s, t, a, m)


def informational_diffs(spark, root):
    _, s, t, a, m = _core(spark, root)
    return options.informational_diffs(s, t, a, m)


# ---- sign-off ---------------------------------------------------------------

def mapping_coverage(spark, root):
    _, s, _, a, m = _core(spark, root)
    return signoff.mapping_coverage(s, a, m)


def completeness_metrics(spark, root):
    t = _t(spark, root)
    return signoff.completeness_metrics(t.source_trades, t.target_trades)


def accuracy_metrics(spark, root):
    t, s, tg, a, m = _core(spark, root)
    return signoff.accuracy_metrics(s, tg, a, m, t.break_taxonomy)


def exception_status(spark, root):
    t = _t(spark, root)
    return signoff.exception_status(t.recon_breaks, t.break_taxonomy)


def signoff_gate(spark, root):
    t, s, tg, a, m = _core(spark, root)
    return signoff.signoff_gate(s, tg, a, m, t.break_taxonomy, t.recon_breaks, t.break_waivers,
                                t.trade_exclusions, t.recon_daily_summary, as_of=SUMMARY_DATE)


# ---- lifecycle --------------------------------------------------------------

def break_lifecycle(spark, root):
    t = _t(spark, root)
    return lifecycle.break_lifecycle(t.recon_breaks, t.break_status_events)


def status_transition_violations(spark, root):
    t = _t(spark, root)
    return lifecycle.status_transition_violations(t.recon_breaks, t.break_status_events)


def break_aging_trend(spark, root):
    """Unresolved breaks per severity and age bucket on every day from the first
    to the last detection in the register."""
    from tieout.plans import trend
    t = _t(spark, root)
    reg = t.recon_breaks
    return trend.break_aging_trend(reg, t.break_taxonomy, t.break_status_events)


def apply_waivers(spark, root):
    t = _t(spark, root)
    return lifecycle.apply_waivers(t.recon_breaks, t.break_waivers).select("break_id", "status")


def waiver_audit(spark, root):
    t = _t(spark, root)
    return lifecycle.waiver_audit(t.recon_breaks, t.break_waivers)


def evidence_gaps(spark, root):
    t = _t(spark, root)
    return lifecycle.evidence_gaps(t.recon_breaks, t.break_taxonomy, t.break_evidence)


# ---- operational reports ----------------------------------------------------

def parallel_run(spark, root):
    _, s, t, a, m = _core(spark, root)
    return parallel.parallel_run(s, t, a, m, PARALLEL_DATES)


def top_break_accounts(spark, root):
    _, s, t, a, m = _core(spark, root)
    return analytics.top_break_accounts(s, t, a, m)


def unmapped_ids_report(spark, root):
    _, s, _, a, m = _core(spark, root)
    return analytics.unmapped_ids_report(s, a, m)


def orphan_target_trades(spark, root):
    t = _t(spark, root)
    return analytics.orphan_target_trades(t.source_trades, t.target_trades)


def settlement_cycle_check(spark, root):
    """Trades of either extract whose settle date is off the standard cycle of
    their currency, the cycle being the source extract's most common lag."""
    from tieout.plans import settlement
    _, s, t, _, _ = _core(spark, root)
    return settlement.settlement_cycle_check(s, t)


def mapping_suggestions(spark, root):
    """For each unmapped in-window source account and security, the target id
    its legacy-id matched targets carry most often."""
    from tieout.plans import mapping_change as M
    _, s, t, a, m = _core(spark, root)
    acc = M.suggest_mappings(s, t, a, m, "account").select(
        F.lit("account").alias("map_name"), F.col("source_account_id").alias("source_id"),
        F.col("target_account_id").alias("suggested_target_id"), "supporting_pairs")
    sec = M.suggest_mappings(s, t, a, m, "security").select(
        F.lit("security").alias("map_name"), F.col("source_security_id").alias("source_id"),
        F.col("target_security_id").alias("suggested_target_id"), "supporting_pairs")
    return acc.unionByName(sec)


def mapping_change_impact(spark, root):
    """Breaks that applying the suggested mappings would clear or create."""
    from tieout.plans import mapping_change as M
    _, s, t, a, m = _core(spark, root)
    return M.suggested_mapping_impact(s, t, a, m)


def position_tieout(spark, root):
    _, s, t, a, m = _core(spark, root)
    return tieouts.position_tieout(s, t, a, m)


def settlement_cash_tieout(spark, root):
    _, s, t, a, _ = _core(spark, root)
    return tieouts.settlement_cash_tieout(s, t, a)


def accuracy_by_trade_date(spark, root):
    _, s, t, a, m = _core(spark, root)
    return analytics.accuracy_by_trade_date(s, t, a, m)


def exclusion_reconciliation(spark, root):
    t, s, tg, a, m = _core(spark, root)
    return analytics.exclusion_reconciliation(s, tg, a, m, t.trade_exclusions)


def late_arrivals(spark, root):
    return analytics.late_arrivals(_t(spark, root).source_trades)


def orders_lineitem_tieout(spark, root):
    t = _t(spark, root)
    return tieouts.orders_lineitem_tieout(t.orders, t.lineitem)


def approx_distinct_break_trades(spark, root):
    _, s, t, a, m = _core(spark, root)
    return analytics.approx_distinct_break_trades(s, t, a, m)


def approx_price_diff_quantiles(spark, root):
    t = _t(spark, root)
    return analytics.approx_price_diff_quantiles(t.source_trades, t.target_trades)


# ---- fallback matching ------------------------------------------------------

def _fp_inputs(spark, root):
    _, s, t, a, m = _core(spark, root)
    norm = R.looked_up_sources(s, a, m)
    return norm, R.sources_in_window(s), R.targets_in_window(t)


def fingerprint_match(spark, root):
    from tieout.operators import fingerprint
    return fingerprint.fingerprint_match(*_fp_inputs(spark, root))


def fingerprint_assignment(spark, root):
    from tieout.operators import fingerprint
    return fingerprint.fingerprint_assignment(*_fp_inputs(spark, root))


def match_groups(spark, root):
    from tieout.operators import fingerprint
    return fingerprint.match_groups(*_fp_inputs(spark, root))


def learned_fallback_matcher(spark, root):
    from tieout.plans import learned
    return learned.learned_fallback_matcher(*_fp_inputs(spark, root))


def price_tieout(spark, root):
    """Price range per trade date and target security on both systems."""
    _, s, t, _, m = _core(spark, root)
    return tieouts.price_tieout(s, t, m)


def daily_activity_tieout(spark, root):
    """Generic control on the two extracts: trade count, net quantity and gross
    per (trade date, target account) after mapping, as a roll-up tie-out."""
    t = _t(spark, root)
    cfg = STANDARD
    src = R.sources_in_window(_dedupe(t.source_trades), cfg)
    tgt = R.targets_in_window(t.target_trades, cfg).dropDuplicates(["target_trade_id"])
    signed = F.when(F.col("side") == "BUY", F.col("quantity")).when(F.col("side") == "SELL", -F.col("quantity"))
    roll = {"trades": F.count(F.lit(1)), "net_qty": F.sum(signed), "gross": F.sum("gross_amount")}
    spec = tieouts.TieSpec(
        left_key=["trade_date", "account_id"], right_key=["trade_date", "account_id"],
        left_rollup=roll, right_rollup=roll,
        left_map={"account_id": (t.account_map, "source_account_id", "target_account_id")},
        rules=[
            ("COUNT_DIFF", lambda: F.col("l_trades") != F.col("r_trades")),
            ("QTY_DIFF", lambda: ~F.col("l_net_qty").eqNullSafe(F.col("r_net_qty"))),
            ("GROSS_DIFF", lambda: F.coalesce(F.abs(F.col("l_gross") - F.col("r_gross")) > 1, F.lit(False))),
        ],
    )
    return tieouts.reconcile_tables(src, tgt, spec)


def allocation_tieout(spark, root):
    """Allocations of each block trade against the block's quantity and gross amount."""
    t = _t(spark, root)
    return tieouts.allocation_tieout(t.get("allocations"), t.source_trades)


def stale_conversions(spark, root):
    """Target trades converted from an outdated version of their source trade."""
    t = _t(spark, root)
    return conversions.stale_conversions(t.source_trades, t.target_trades)


def allocation_breaks(spark, root):
    """Allocations with a blank or unknown block, an unmapped or repeated account, or another price than their block."""
    t = _t(spark, root)
    return tieouts.allocation_breaks(t.get("allocations"), t.source_trades, t.account_map)


def conversion_ledger(spark, root):
    """What became of every source trade in the window, as evidence of completeness."""
    t, s, tg, a, m = _core(spark, root)
    return conversions.conversion_ledger(s, tg, a, m, t.trade_exclusions)


def open_break_exposure(spark, root):
    """Trade value behind unresolved breaks per severity, owner team and currency."""
    t = _t(spark, root)
    return exposure.open_break_exposure(t.recon_breaks, t.break_taxonomy, t.break_status_events, t.break_waivers,
                                        t.source_trades, t.target_trades)


def break_episodes(spark, root):
    """How long each break lasted, and whether it came back."""
    return episodes.break_episodes(_t(spark, root).recon_breaks)


def break_dossier(spark, root):
    """Everything recorded about each break, over all runs, as one timeline."""
    t = _t(spark, root)
    return dossier.break_dossier(t.recon_breaks, t.break_taxonomy, t.break_status_events, t.break_evidence, t.break_waivers)


def extract_gaps(spark, root):
    """Trades that targets, allocations, breaks or exclusions name but the source extract lacks."""
    t = _t(spark, root)
    return source_gaps.extract_gaps(t.source_trades, t.target_trades, t.get("allocations"), t.recon_breaks, t.trade_exclusions)


def custodian_settlement(spark: SparkSession, root: str, statement: DataFrame | None = None) -> DataFrame:
    """Target trades against a custodian's statement, by default ``root/custodian_statement.parquet``."""
    t = _t(spark, root)
    return custody.custodian_settlement(t.target_trades, t.get("custodian_statement") if statement is None else statement)

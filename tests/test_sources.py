"""Delimited-text load round trip, type conforming and load checks."""

import datetime as dt
import tempfile
from collections import Counter
from decimal import Decimal

import pytest

from tieout import schemas
from tieout.operators import checks
from tieout.sources.conform import conform_rejects, conform_types
from tieout.sources.csv_extract import csv_extract_load, write_csv_extract
from tieout.sources.tables import Tables

from .builders import source_df
from .conftest import data_dir


def test_csv_round_trip_keeps_blanks_nulls_and_unicode(spark):
    # Made-up awkward values: empty strings, blanks, quotes, commas, newlines, accents.
    rows = [dict(source_trade_id="R1", trader="", side=" SELL", currency=None, status='says "hi", ok'),
            dict(source_trade_id="R2", trader="Zoë 東京\nline2", price=None, settle_date=None),
            dict(source_trade_id="R2", trader="Zoë 東京\nline2", price=None, settle_date=None),
            dict(source_trade_id="R3", price="0", created_ts=dt.datetime(2026, 1, 2, 3, 4, 5, 123456))]
    df = source_df(spark, rows)
    path = tempfile.mkdtemp(prefix="tieout-csv-") + "/extract"
    write_csv_extract(df, path)
    good, bad = csv_extract_load(spark, path, schemas.SOURCE_TRADES, multi_line=True)
    assert bad.count() == 0
    assert Counter(tuple(r) for r in good.collect()) == Counter(tuple(r) for r in df.collect())
    assert good.schema == schemas.SOURCE_TRADES


def test_csv_round_trip_on_real_extract(spark):
    df = Tables(spark, data_dir("odd")).source_trades
    path = tempfile.mkdtemp(prefix="tieout-csv-") + "/extract"
    write_csv_extract(df, path)
    good, bad = csv_extract_load(spark, path, schemas.SOURCE_TRADES, multi_line=True)
    assert bad.count() == 0
    assert Counter(tuple(r) for r in good.collect()) == Counter(tuple(r) for r in df.collect())


def test_csv_lines_that_do_not_fit_are_reported_with_their_text(spark):
    folder = tempfile.mkdtemp(prefix="tieout-lines-")
    schema = schemas._struct(("code", schemas.S), ("day", schemas.D), ("amount", schemas.GROSS))
    # Made-up lines: a good one, one too short, one too long, one with a bad date.
    lines = ["code,day,amount", "A,2026-01-05,1.50", "B,2026-01-05", "C,2026-01-05,2.00,9", "D,5 Jan,3.00"]
    with open(f"{folder}/lines.csv", "w") as f:
        f.write("\n".join(lines) + "\n")
    for multi_line in (False, True):
        good, bad = csv_extract_load(spark, f"{folder}/lines.csv", schema, multi_line)
        assert [tuple(r) for r in good.collect()] == [("A", dt.date(2026, 1, 5), Decimal("1.50"))]
        found = {r.raw_text.strip(): r.conform_errors for r in bad.collect()}
        assert found == {lines[2]: [], lines[3]: [], lines[4]: ["day"]}
        assert good.count() == 1 and bad.count() == 3


def test_csv_fields_follow_the_header(spark):
    folder = tempfile.mkdtemp(prefix="tieout-header-")
    for name, header in (("map", "target_account_id,source_account_id"), ("other", "target,source_account_id")):
        with open(f"{folder}/{name}.csv", "w") as f:
            f.write(header + "\nX,A\n")
    good, _ = csv_extract_load(spark, f"{folder}/map.csv", schemas.ACCOUNT_MAP)
    assert [r.asDict() for r in good.collect()] == [{"source_account_id": "A", "target_account_id": "X"}]
    with pytest.raises(ValueError, match="header"):
        csv_extract_load(spark, f"{folder}/other.csv", schemas.ACCOUNT_MAP)


def test_conform_rounds_and_flags(spark):
    raw = spark.createDataFrame(
        [("A", "2026-01-05", "2.345", "10000000000", "1.5"), ("B", "not a date", "1.00", "1", "x")],
        "source_trade_id string, trade_date string, gross_amount string, price string, quantity string")
    schema = schemas._struct(("source_trade_id", schemas.S), ("trade_date", schemas.D),
                             ("gross_amount", schemas.GROSS), ("price", schemas.PRICE), ("quantity", schemas.QTY))
    out = {r.source_trade_id: r for r in conform_types(raw, schema).collect()}
    assert out["A"].gross_amount == Decimal("2.35") and out["A"].price is None
    assert out["A"].conform_errors == ["price"]
    assert sorted(out["B"].conform_errors) == ["quantity", "trade_date"]
    assert conform_rejects(conform_types(raw, schema)).count() == 2


def test_cut_off_dates_and_times_are_faults(spark):
    schema = schemas._struct(("key", schemas.S), ("day", schemas.D), ("at", schemas.TS))
    good = [("A", "2026-02-03", "2026-02-03 04:05:06"), ("B", None, "2026-02-03T04:05:06.123456")]
    bad = [("C", "2026", "2026-02-03"), ("D", "2026-02", "2026-02-03 04"), ("E", "2026-02-03T99", "04:05:06"),
           ("F", " 2026-02-03", "2026-02-03 04:05:99"), ("G", "2026-02-30", "")]
    rows = conform_types(spark.createDataFrame(good + bad, "key string, day string, at string"), schema).collect()
    assert {r.key: r.conform_errors for r in rows} == {k: [] if k in "AB" else ["day", "at"] for k, *_ in good + bad}
    folder = tempfile.mkdtemp(prefix="tieout-dates-")
    with open(f"{folder}/x.csv", "w") as out:
        out.write("key,day,at\nA,2026-02-03,\\N\nB,2026,\\N\nC,2026-02,\\N\nD,2026-02-03T99,\\N\n")
    loaded, failed = csv_extract_load(spark, f"{folder}/x.csv", schema)
    assert [r.key for r in loaded.collect()] == ["A"] and [r.conform_errors for r in failed.collect()] == [["day"]] * 3


def test_primary_key_and_not_null_checks(spark):
    m = spark.createDataFrame([("A", "X"), ("A", "Y"), ("B ", None), ("B", "Z"), (None, "Q")], schemas.ACCOUNT_MAP)
    pk = {(r.key_value, r.row_count) for r in checks.check_primary_key(m, "source_account_id", "account_map").collect()}
    assert pk == {("A", 2), (None, 1)}
    nn = {r.column_name: r.null_count for r in
          checks.check_not_null(m, ["source_account_id", "target_account_id"], "account_map").collect()}
    assert nn == {"source_account_id": 1, "target_account_id": 1}


def test_only_lines_that_share_a_key_are_compared(spark):
    from tieout.sources.sorting import sort_lines

    rows = [("A", "1"), ("B", "2"), ("B", "2"), ("C", "3"), ("C", "4"), ("D", None)]
    lines = spark.createDataFrame([(k, v, f"{k},{v}", False, []) for k, v in rows],
                                  "k string, v string, raw_text string, wrong_fields boolean, conform_errors array<string>")
    work = tempfile.mkdtemp(prefix="tieout-sort-") + "/shared"
    stored, rejected = sort_lines(lines, ["k", "v"], "k", ["v"], work)
    assert sorted(map(tuple, stored.collect())) == [("A", "1"), ("B", "2")]
    assert sorted(map(tuple, rejected.collect())) == [
        ("B,2", "REPEATED_KEY", 1), ("C,3", "REPEATED_KEY", 1), ("C,4", "REPEATED_KEY", 1), ("D,None", "NULL_REQUIRED", 1)]
    assert spark.read.parquet(work).count() == 4

"""Checks of the delivered data against values worked out by hand. All lines are made up for the tests."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest

from regpanel.operators.late import late_export_report, late_growth_changes
from regpanel.operators.offices import office_coverage
from regpanel.operators.quality import dropped_lines, ingest_quality, maker_spellings, panel_reconciliation
from regpanel.operators.shifts import growth_outliers, market_share_shift
from tests.fixtures import panel_frame

WIDE = "record_id long, source_file string, exported_at timestamp, office_code string, state string, " \
    "maker string, vehicle_type string, year string, jan string, apr string"


def wide(spark, rows):
    """Lines of (record, file, export day, office, maker, category, year, jan, apr)."""
    day = lambda text: datetime.fromisoformat(text).replace(tzinfo=timezone.utc)
    return spark.createDataFrame([(r[0], r[1], day(r[2]), r[3], "S1", *r[4:]) for r in rows], WIDE)


def test_ingest_quality_counts_copies_and_bad_cells(spark):
    lines = wide(spark, [
        (1, "a", "2021-01-05", "O", "M", "2W", "2020", "1,000", " "),
        (1, "a", "2021-01-05", "O", "M", "2W", "2020", "1,000", " "),
        (2, "a", "2021-01-05", "O", "M", "2W", "2020", "NA", "inf"),
        (3, "a", "2021-01-05", "O", " ", "2W", "unknown", "NA", None),
        (4, "b", "2021-01-05", "O", "M", None, "2020.0", "5", "5"),
        (4, "b", "2021-01-05", "O", "M", None, "2020.0", "5", "5"),
    ])
    rows = {r.source_file: tuple(r)[1:] for r in ingest_quality(lines).collect()}
    assert rows == {"a": (4, 1, 2, 2, 1, 1000.0), "b": (2, 2, 0, 0, 1, 0.0)}
    reasons = sorted((r.record_id, r.reason) for r in dropped_lines(lines).collect())
    assert reasons == [(3, "missing maker, missing year"), (4, "missing category"), (4, "missing category")]


def test_maker_spellings_fold_case_and_inner_space(spark):
    rows = [("Al Pha", "2W", 2020, 1, 5, None), ("ALPHA", "2W", 2020, 1, 9, None), ("alpha", "4W", 2020, 1, 9, None)]
    result = maker_spellings(panel_frame(spark, [*rows, ("Älpha", "2W", 2020, 1, 1, None)])).collect()
    assert {r.maker: tuple(r)[1:] for r in result} == {
        "Al Pha": ("ALPHA", 3, 5.0, 23.0),
        "ALPHA": ("ALPHA", 3, 9.0, 23.0),
        "alpha": ("ALPHA", 3, 9.0, 23.0),
        "Älpha": ("Älpha", 1, 1.0, 1.0),
    }


def test_reconciliation_sums_rows_and_keeps_null_quarters(spark):
    left = [("M", "2W", 2020, 1, 4, None), ("M", "2W", 2020, 1, 6, None), ("M", "2W", 2020, None, 2, None), ("M", "2W", 2020, 2, 1, None)]
    right = [("M", "2W", 2020, 1, 10, None), ("M", "2W", 2020, 2, 3, None), ("m", "2W", 2020, 1, 7, None)]
    result = panel_reconciliation(panel_frame(spark, left), panel_frame(spark, right)).collect()
    assert {(r.maker, r.quarter): (r.precomputed, r.derived, r.difference, r.status) for r in result} == {
        ("M", 1): (10.0, 10.0, 0.0, "equal"),
        ("M", None): (2.0, None, None, "precomputed only"),
        ("M", 2): (1.0, 3.0, -2.0, "different"),
        ("m", 1): (None, 7.0, None, "derived only"),
    }


def test_office_coverage_lists_quarters_missing_while_open(spark):
    lines = wide(spark, [
        (1, "a", "2021-01-05", " O1", "M", "2W", "2020", "1", "0"),
        (2, "a", "2021-01-05", "O1", "N", "2W", "2021", "-3", " "),  # corrections and blanks report nothing
        (3, "a", "2021-01-05", "O2", "M", "4W", "2021", "5", "NA"),
        (4, "a", "2021-01-05", "O3", None, "4W", "2022", "5", "5"),  # dropped, but it names the office
        (5, "a", "2021-01-05", None, "M", "4W", "2019", "5", "NA"),
    ])
    offices = [(1, "O1", "S1", None, None), (2, "O2", "S2", date(2020, 4, 1), date(2020, 12, 31)), (3, "O4", "S4", date(2021, 3, 31), None)]
    register = spark.createDataFrame(offices, "office_id long, office_code string, state string, opened_on date, closed_on date")
    assert {tuple(r) for r in office_coverage(lines, register).collect()} == {
        (1, "O1", "S1", 2, 1, 2, "2019-Q1, 2021-Q1"),
        (2, "O2", "S2", 1, 1, 1, "2020-Q2"),
        (3, "O4", "S4", 0, 0, 1, "2021-Q1"),
        (None, "O3", "S1", 0, 0, 4, "2019-Q1, 2020-Q1, 2020-Q2, 2021-Q1"),
    }


def test_late_lines_change_reported_growth(spark):
    lines = wide(spark, [
        (1, "a", "2021-01-05", "O", "M", "2W", "2020", "100", "200"),
        (2, "b", "2021-03-31", "O", "M", "2W", "2020", "100", "0"),  # the year is still open
        (3, "b", "2021-03-31", "O", "M", "2W", "2021", "100", "0"),
        (4, "c", "2021-04-01", "O", "M", "2W", "2020", "0", "200"),
        (5, "c", "2021-04-01", "O", "M", "2W", "2019", "50", "50"),  # a new year before the reported ones
        (6, "d", "2021-05-01", "O", "N", "2W", "2020", "50", "50"),  # nothing was reported before
    ])
    changes = late_growth_changes(lines)
    assert {tuple(r) for r in changes.collect()} == {
        ("c", "M", "2W", 2020, 1, None, 300.0),
        ("c", "M", "2W", 2020, 2, 0.0, 100.0),
        ("c", "M", "2W", 2021, 1, -50.0, -75.0),
    }
    report = {tuple(r) for r in late_export_report(lines, changes).collect()}
    assert report == {("a", 1, 0, 0), ("b", 2, 0, 0), ("c", 2, 2, 3), ("d", 1, 1, 0)}


def test_share_shift_follows_entries_and_exits(spark):
    rows = [("A", "2W", 2020, 1, 30, None), ("B", "2W", 2020, 1, 10, None), ("B", "2W", 2021, 1, 5, None), ("C", "2W", 2021, 1, 5, None)]
    result = market_share_shift(panel_frame(spark, [*rows, ("A", "2W", 2023, 1, 0, None)])).collect()
    assert {(r.year, r.maker): tuple(r)[3:] for r in result} == {
        (2020, "A"): (30.0, 75.0, None, None, 1),
        (2020, "B"): (10.0, 25.0, None, None, 2),
        (2021, "A"): (0.0, 0.0, 75.0, -75.0, None),
        (2021, "B"): (5.0, 50.0, 25.0, 25.0, 1),
        (2021, "C"): (5.0, 50.0, 0.0, 50.0, 2),
        (2023, "A"): (0.0, None, None, None, 1),
    }


def test_growth_outliers_need_a_history(spark):
    usual = [("A", "2W", 2018 + i // 4, i % 4 + 1, 10, g) for i, g in enumerate([None, 1, 2, 3, 4, 5, 6, 7, 500])]
    short = [("B", "2W", 2020, q, 10, g) for q, g in ((1, 1), (2, 2), (3, 900))]
    result = growth_outliers(panel_frame(spark, usual + short)).collect()
    assert len(result) == 11
    assert [(r.maker, r.qoq_growth_pct) for r in result if r.outlier] == [("A", 500.0)]
    found = next(r for r in result if r.outlier)
    assert found.usual == 4.5 and found.score == pytest.approx((500 - 4.5) / (1.4826 * 2))


def test_late_changes_parse_the_lines_once(spark):
    lines = wide(spark, [(1, "a", "2021-01-05", "O", "M", "2W", "2020", "1", "2"), (2, "b", "2022-01-05", "O", "M", "2W", "2020", "3", "4")])
    changes = late_growth_changes(lines)
    assert "rlike" not in changes._jdf.queryExecution().optimizedPlan().toString().lower()  # the parsed sums are stored
    assert [(r.source_file, r.quarter) for r in changes.orderBy("quarter").collect()] == [("b", 2)]  # 100 % became 50 %

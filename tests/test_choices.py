"""Jobs with a choice of makers or years, and the default choice of makers, checked by hand."""

from __future__ import annotations

import pytest

from regpanel.operators.filters import Selection, apply_selection, keep_largest_makers
from regpanel.plans import compare
from tests.fixtures import panel_frame


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    """A wide export of four made-up makers; JAN counts 100, 40, 30 and 20 in 2021, twice that in 2022."""
    folder = tmp_path_factory.mktemp("export")
    cells = {"A": 100, "B": 40, "C": 30, "D": 20}
    rows = [(m, "2W" if year == "2021" else "4W", year, str(n * k)) for m, n in cells.items() for year, k in (("2021", 1), ("2022", 2))]
    spark.createDataFrame(rows, "maker string, vehicle_type string, year string, jan string").write.parquet(
        f"{folder}/registrations_wide.parquet"
    )
    return str(folder)


def _rows(df) -> list[tuple]:
    return sorted(tuple(row) for row in df.collect())


def test_jobs_take_makers(spark, tables):
    assert _rows(compare.maker_portfolio(spark, tables, maker="D")) == [
        ("D", "2W", 20.0, pytest.approx(100 / 3)),
        ("D", "4W", 40.0, pytest.approx(200 / 3)),
    ]
    assert [r[:2] for r in _rows(compare.maker_trend(spark, tables, maker="C"))][0] == ("C", "2021-Q1")
    assert _rows(compare.compare_makers_totals(spark, tables, makers=["D", "B"])) == [("B", 120.0), ("D", 60.0)]
    assert {r[0] for r in _rows(compare.compare_makers_trend(spark, tables, makers=["D", "B"]))} == {"B", "D"}
    assert {r[0] for r in _rows(compare.compare_makers_metrics(spark, tables))} == {"A", "B", "C"}
    with pytest.raises(ValueError):
        compare.compare_makers_totals(spark, tables, makers=["A"])


def test_jobs_take_years(spark, tables):
    assert [r[:2] for r in _rows(compare.compare_years(spark, tables, years=[2022, 2020]))] == [(2020, 0.0), (2022, 380.0)]
    assert _rows(compare.year_changes(spark, tables, years=[2022, 2021])) == [("2022 → 2021", -190.0, -50.0)]
    assert _rows(compare.year_changes(spark, tables, years=[2021, 2022], metric="makers")) == [("2021 → 2022", 0.0, 0.0)]


def test_largest_makers_are_ranked_before_other_filters(spark):
    # M01 is largest through 4W only; among 2W rows it is the smallest of 17 makers
    rows = [("M01", "4W", 2022, 1, 1000, None), ("M01", "2W", 2022, 1, 1, None)]
    rows += [(f"M{i:02}", "2W", 2022, 1, 10 * i, None) for i in range(2, 18)]
    panel = panel_frame(spark, rows)
    expected = {"M01", *(f"M{i:02}" for i in range(4, 18))}
    assert {r.maker for r in keep_largest_makers(panel, 15).collect()} == expected
    assert {r.maker for r in apply_selection(panel, Selection(vehicle_types=("2W",))).collect()} == expected

"""Trends, growth series and rankings of the hand-made wide export, with values worked out by hand."""

from __future__ import annotations

import pytest

from regpanel.operators import growth as G
from regpanel.operators import market as M
from regpanel.operators import profile as P
from regpanel.operators import rankings as K
from regpanel.operators import reports as R
from regpanel.operators.ingest import wide_to_quarterly
from tests.fixtures import WIDE_DIRTY_HEADER, WIDE_DIRTY_PANEL, WIDE_DIRTY_ROWS, panel_frame, text_frame


@pytest.fixture(scope="module")
def panel(spark):
    return wide_to_quarterly(text_frame(spark, WIDE_DIRTY_HEADER, WIDE_DIRTY_ROWS)).cache()


def test_category_trends(panel):
    quarters = {(r.vehicle_type, r.year_quarter): r.volume for r in M.category_trend_quarterly(panel).collect()}
    assert quarters == {
        ("2W", "2022-Q1"): 2000, ("2W", "2022-Q2"): 3000, ("2W", "2022-Q3"): 0, ("2W", "2022-Q4"): 1200,
        ("2W", "2023-Q1"): 2000, ("2W", "2023-Q2"): 1000, ("2W", "2023-Q3"): 1050, ("2W", "2023-Q4"): 300,
        ("4W", "2021-Q1"): 30, ("4W", "2021-Q2"): 60, ("4W", "2021-Q3"): 30, ("4W", "2021-Q4"): 30,
        ("4W", "2023-Q1"): 45, ("4W", "2023-Q2"): 180, ("4W", "2023-Q3"): 90, ("4W", "2023-Q4"): 90,
    }
    years = {(r.vehicle_type, r.year): r.volume for r in M.category_trend_yearly(panel).collect()}
    assert years == {("2W", 2022): 6200, ("2W", 2023): 4350, ("4W", 2021): 150, ("4W", 2023): 405}


def test_quarterly_growth_by_category_bridges_gaps(panel):
    rows = {(r.vehicle_type, r.year_quarter): r.qoq_growth_pct for r in G.grouped_qoq_growth(panel).collect()}
    two_wheelers = [rows["2W", f"{year}-Q{q}"] for year in (2022, 2023) for q in (1, 2, 3, 4)]
    assert two_wheelers[:4] == [None, pytest.approx(50), pytest.approx(-100), None]  # no growth over an empty quarter
    assert two_wheelers[4:] == pytest.approx([200 / 3, -50, 5, -500 / 7])
    assert rows["4W", "2021-Q1"] is None
    assert rows["4W", "2023-Q1"] == pytest.approx(50)  # 45 against 30 in the last quarter of 2021


def test_growth_series(panel):
    found = {(r.maker, r.vehicle_type, r.year_quarter): r[3] for r in G.growth_series_qoq(panel).collect()}
    expected = {
        (maker, category, f"{year}-Q{quarter}"): growth
        for (maker, category, year), (_, values) in WIDE_DIRTY_PANEL.items()
        for quarter, growth in enumerate(values, 1)
        if growth is not None
    }
    assert found == pytest.approx(expected) and len(found) == 16
    yearly = {(r.vehicle_type, r.year): r.yoy_growth_pct for r in G.growth_series_yoy(panel).collect()}
    assert yearly == pytest.approx({("2W", 2023): -1850 / 62, ("4W", 2023): 170})


def test_growth_against_volatility(panel):
    rows = {r.vehicle_type: (r.avg_growth, r.volatility) for r in G.category_growth_vs_volatility(panel).collect()}
    assert rows == {"2W": (-5.56, 72.65), "4W": (50.0, 122.47)}


def test_rankings(panel):
    top = [tuple(r) for r in K.top_makers(panel, 2).orderBy("position").collect()]
    assert top == [(1, "ALPHA", 9800.0), (2, "GAMMA", 750.0)]
    leaders = [tuple(r) for r in K.growth_leaders(panel).orderBy("position").collect()]
    assert leaders == [(1, "BETA", 50.0, 7), (2, "GAMMA", pytest.approx(100 / 3), 3), (3, "ALPHA", -25.0, 6)]
    assert [tuple(r) for r in K.leading_category(panel).collect()] == [("2W", 10550.0, pytest.approx(1055000 / 11105))]
    assert [tuple(r) for r in K.fastest_growing_category(panel).collect()] == [("4W", 50.0, 7)]
    assert [tuple(r) for r in K.peak_year(panel).collect()] == [(2022, 6200.0)]


def test_a_large_maker_without_growth_takes_its_place(spark):
    rows = [("A", "2W", 2023, 1, 100, None), ("B", "2W", 2023, 1, 50, 5), ("C", "2W", 2023, 1, 10, 5)]
    assert [tuple(r) for r in K.top_makers_with_growth(panel_frame(spark, rows), 2).collect()] == [("B", 50.0)]


def test_dataset_profile(panel):
    assert [tuple(r) for r in P.dataset_profile(panel).collect()] == [(20, 2021, 2023, 3, 2, 12, "2W, 4W")]


def test_market_insights_and_latest_year(panel):
    facts = [(r.subject, r.value) for r in R.market_insights(panel).orderBy("position").collect()]
    assert facts == [
        ("4W", 50.0), ("2W", pytest.approx(1055000 / 11105)), ("ALPHA", 9800.0), ("2021 to 2023", 3.0), ("2023", 4755.0),
    ]
    assert [tuple(r) for r in M.latest_year_total(panel).collect()] == [(2023, 4755.0)]

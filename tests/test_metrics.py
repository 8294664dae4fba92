"""Metrics on the hand-made wide export, whose expected values are worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from regpanel.operators import compare as C
from regpanel.operators import growth as G
from regpanel.operators import market as M
from regpanel.operators import profile as P
from regpanel.operators import rankings as K
from regpanel.operators import reports as R
from regpanel.operators import scorecard as SC
from regpanel.operators.filters import Selection, apply_selection, filter_growth_range
from regpanel.operators.ingest import wide_to_quarterly
from tests.fixtures import WIDE_DIRTY_HEADER, WIDE_DIRTY_ROWS, panel_frame, text_frame


@pytest.fixture(scope="module")
def panel(spark):
    return wide_to_quarterly(text_frame(spark, WIDE_DIRTY_HEADER, WIDE_DIRTY_ROWS)).cache()


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_filtered_summary(panel):
    r = one(P.filtered_summary(panel))
    assert (r.records, r.makers, r.categories, r.quarters, r.volume) == (20, 3, 2, 12, 11105.0)


def test_category_share(panel):
    rows = {r.vehicle_type: (r.volume, r.share_pct, r.position) for r in M.category_share(panel).collect()}
    assert rows == {"2W": (10550.0, 95.0, 1), "4W": (555.0, 5.0, 2)}


def test_latest_yoy(panel):
    r = one(G.latest_yoy(panel))
    assert r.latest_year == 2023 and r.yoy_growth_pct == pytest.approx(-23.3065, abs=1e-4)


def test_avg_growth_and_momentum(panel):
    r = one(G.avg_qoq_growth(panel))
    assert (r.avg_qoq_growth_pct, r.growth_rows, r.direction) == (18.75, 16, "up")
    m = one(G.growth_momentum(panel))
    assert (m.positive_pct, m.band) == (43.75, "Moderate")


def test_concentration(panel):
    t = one(M.top_n_concentration(panel, 5))
    assert (t.top_share_pct, t.band) == (100.0, "Highly Concentrated")
    h = one(M.hhi(panel))
    assert h.hhi == pytest.approx(7858.3944, abs=1e-4) and h.band == "Highly Concentrated"


def test_segment_size_and_entrants(panel):
    assert one(M.avg_segment_size(panel)).avg_segment_size == pytest.approx(493.9583, abs=1e-4)
    assert one(M.new_entrants(panel)).entrants == 2


def test_category_volatility(panel):
    rows = {r.vehicle_type: (round(r.volatility, 4), r.band, r.position) for r in G.category_volatility(panel).collect()}
    assert rows == {"2W": (72.6483, "red", 1), "4W": (122.4745, "red", 2)}


def test_growth_heatmap(panel):
    cells = {(r.maker, r.year): round(r.avg_growth, 4) for r in SC.growth_heatmap(panel).collect()}
    assert cells == {
        ("ALPHA", 2021): 0.0, ("ALPHA", 2022): -25.0, ("ALPHA", 2023): -25.0,
        ("BETA", 2021): 16.6667, ("BETA", 2022): 0.0, ("BETA", 2023): 75.0,
        ("GAMMA", 2021): 0.0, ("GAMMA", 2022): 0.0, ("GAMMA", 2023): 33.3333,
    }


def test_maker_scorecard_alpha(panel):
    r = [x for x in SC.maker_scorecard(panel).collect() if x.maker == "ALPHA"][0]
    assert (r.volume, r.avg_row, r.categories, r.quarters, r.peak_row) == (9800.0, 1225.0, 1, 8, 3000.0)
    assert r.avg_growth == pytest.approx(-25) and r.volatility == pytest.approx(68.9202, abs=1e-4)
    assert r.positive_pct == pytest.approx(33.3333, abs=1e-4)


def test_growth_range_keeps_null_growth(panel):
    assert filter_growth_range(panel, -50, 100).count() == 17


def test_yoy_by_category_bridges_gaps(panel):
    rows = {(r.vehicle_type, r.year): r.yoy_growth_pct for r in G.yoy_growth_by_category(panel).collect()}
    assert rows[("2W", 2023)] == pytest.approx(-29.8387, abs=1e-4)
    assert rows[("4W", 2023)] == pytest.approx(170.0)
    assert rows[("4W", 2021)] is None


def test_year_changes_default_and_reversed(panel):
    r = one(C.year_changes(panel))
    assert r.period == "2022 → 2023" and r.change == -1445.0
    assert r.change_pct == pytest.approx(-23.3065, abs=1e-4)
    rev = one(C.year_changes(panel, years=[2023, 2022]))
    assert rev.period == "2023 → 2022" and rev.change == 1445.0


def test_compare_years_includes_empty_years(panel):
    rows = {r.year: (r.volume, r.avg_row, r.active_makers) for r in C.compare_years(panel, [2020, 2023]).collect()}
    assert rows[2020] == (0.0, None, 0)
    assert rows[2023][2] == 3


def test_compare_needs_two(panel):
    with pytest.raises(ValueError):
        C.compare_makers_totals(panel, ["ALPHA"])
    with pytest.raises(ValueError):
        C.compare_years(panel, [2023])
    with pytest.raises(ValueError):
        C.year_changes(panel, [2022, 2023, 2022])


def test_peaks_and_top_growth_rows(panel):
    q = one(K.peak_quarter(panel))
    assert (q.year_quarter, q.volume) == ("2022-Q2", 3000.0)
    rows = [(r.maker, r.year_quarter) for r in K.top_growth_rows(panel, 5).orderBy("position").collect()]
    assert rows == [("BETA", "2023-Q2"), ("BETA", "2021-Q2"), ("GAMMA", "2023-Q4"), ("ALPHA", "2022-Q2"), ("ALPHA", "2023-Q1")]


def test_consistent_growers(panel):
    rows = [(r.maker, round(r.score, 4)) for r in K.consistent_growers(panel, 5).orderBy("position").collect()]
    assert rows == [("GAMMA", 0.4308), ("BETA", 0.4049), ("ALPHA", -0.3576)]


def test_kpi_summary(panel):
    r = one(R.kpi_summary(panel))
    assert r.total_registrations == 11105 and r.latest_year == 2023
    assert r.leading_category == "2W" and r.leading_maker == "ALPHA"
    assert r.leading_maker_share_pct == pytest.approx(9800 / 11105 * 100)
    assert r.quarter_count == 12 and r.growth_direction == "up"


def test_market_insights_order(panel):
    kinds = [r.kind for r in R.market_insights(panel).orderBy("position").collect()]
    assert kinds == ["fastest_growing_category", "leading_category", "leading_maker", "coverage", "latest_year"]


def test_default_selection_drops_negative_rows(spark):
    p = panel_frame(spark, [("A", "2W", 2023, 1, 10, None), ("A", "2W", 2023, 2, -5, None), ("B", "2W", 2023, 1, 3, None)])
    assert apply_selection(p, Selection()).count() == 2


def test_boundaries(spark):
    four = panel_frame(spark, [(m, "2W", 2023, 1, 10, None) for m in "ABCD"])
    h = one(M.hhi(four))
    assert (round(h.hhi, 6), h.band) == (2500.0, "Moderately Concentrated")
    top80 = panel_frame(spark, [(m, "2W", 2023, 1, 16, None) for m in "ABCDE"] + [(m, "2W", 2023, 1, 10, None) for m in "FG"])
    t = one(M.top_n_concentration(top80, 5))
    assert (round(t.top_share_pct, 6), t.band) == (80.0, "Moderately Concentrated")
    two_years = panel_frame(spark, [("A", "2W", 2022, 1, 1, None), ("B", "2W", 2023, 1, 1, None)])
    assert one(M.new_entrants(two_years)).entrants == 2
    one_year = panel_frame(spark, [("A", "2W", 2022, 1, 1, None)])
    assert one(M.new_entrants(one_year)).entrants is None
    gap = panel_frame(spark, [("A", "2W", 2021, 1, 5, None), ("A", "2W", 2023, 1, 7, None)])
    assert one(G.latest_yoy(gap)).yoy_growth_pct is None
    zero = panel_frame(spark, [("A", "2W", 2022, 1, 0, None), ("A", "2W", 2023, 1, 10, None)])
    assert one(G.latest_yoy(zero)).yoy_growth_pct == 0.0
    assert [r.yoy_growth_pct for r in G.yoy_growth_by_category(zero).orderBy("year").collect()] == [None, None]


def test_single_growth_row_has_null_volatility(spark):
    p = panel_frame(spark, [("A", "2W", 2023, 1, 10, None), ("A", "2W", 2023, 2, 12, 20.0)])
    assert one(G.category_volatility(p)).band == "red"
    assert K.growth_leaders(p).count() == 0


def test_ties_break_alphabetically(spark):
    p = panel_frame(spark, [("ZED", "2W", 2023, 1, 10, None), ("ABE", "2W", 2023, 1, 10, None)])
    assert one(K.leading_maker(p)).maker == "ABE"
    assert one(R.kpi_summary(p)).leading_maker == "ABE"


def test_histogram_edges(spark):
    p = panel_frame(spark, [("A", "2W", 2023, q, 1, g) for q, g in [(1, 0.0), (2, 30.0), (3, 15.0), (4, 29.0)]])
    rows = {r.bin: r.rows for r in G.growth_histogram(p, 30).collect()}
    assert rows == {1: 1, 16: 1, 30: 2}
    flat = panel_frame(spark, [("A", "2W", 2023, q, 1, 5.0) for q in (1, 2)])
    r = one(G.growth_histogram(flat, 30))
    assert (r.bin, r.bin_start, r.bin_end, r.rows) == (1, 5.0, 5.0, 2)


def test_dimension_values_positions(spark):
    makers = [f"M{i:03d}" for i in range(50)] + ["m000", "Éclair"]
    p = panel_frame(spark, [(m, "2W", 2020 + i % 3, 1, 1, None) for i, m in enumerate(makers)])
    out = P.dimension_values(p.repartition(5))
    got = [r.value for r in out.where("dimension = 'maker'").orderBy("position").collect()]
    assert got == sorted(makers)
    pos = [r.position for r in out.where("dimension = 'maker'").orderBy("position").collect()]
    assert pos == list(range(1, len(makers) + 1))
    years = [r.value for r in out.where("dimension = 'year'").orderBy("position").collect()]
    assert years == ["2020", "2021", "2022"]

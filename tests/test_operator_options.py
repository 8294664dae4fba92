"""Operator options that the default jobs do not exercise."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from regpanel.operators import compare as C
from regpanel.operators import market as M
from regpanel.operators import scorecard as SC
from regpanel.operators.filters import (
    Selection,
    apply_selection,
    filter_categories,
    filter_makers,
    filter_years,
    slice_panel,
)
from tests.fixtures import panel_frame

# Made-up panel: three makers, two categories, three years.
ROWS = [
    ("A", "2W", 2021, 1, 100, None), ("A", "2W", 2022, 1, 150, 50.0), ("A", "4W", 2022, 2, 50, None),
    ("B", "2W", 2021, 1, 80, None), ("B", "2W", 2023, 1, 40, -50.0), ("B", "4W", 2023, 3, 0, None),
    ("C", "4W", 2022, 1, 30, None), ("C", "4W", 2023, 1, 60, 100.0), ("C", "2W", 2023, 2, -5, None),
]


@pytest.fixture(scope="module")
def panel(spark):
    return panel_frame(spark, ROWS).cache()


def test_filters(panel):
    assert filter_categories(panel, []).count() == 0
    assert filter_categories(panel, None).count() == len(ROWS)
    assert filter_years(panel, 2022, None).count() == 7
    assert filter_years(panel, None, 2021).count() == 2
    assert set(r.maker for r in filter_makers(panel, "custom", ["C", "Z"]).collect()) == {"C"}
    assert slice_panel(panel, makers=["A"], years=[2022]).count() == 2
    sel = Selection(vehicle_types=("2W",), maker_mode="custom", makers=("A", "B"), min_registrations=50, growth_range=(0, 60))
    assert sorted((r.maker, r.year) for r in apply_selection(panel, sel).collect()) == [("A", 2021), ("A", 2022), ("B", 2021)]
    with pytest.raises(ValueError):
        Selection(maker_mode="everyone")


def test_hierarchy_laws(panel):
    tree = M.market_hierarchy(panel).collect()
    cats = {r.vehicle_type: r for r in tree if r.level == "category"}
    assert sum(r.pct_of_parent for r in cats.values()) == pytest.approx(100.0)
    for vt, parent in cats.items():
        children = [r for r in tree if r.level == "maker" and r.vehicle_type == vt]
        assert sum(r.volume for r in children) == pytest.approx(parent.volume)
        assert sum(r.pct_of_parent for r in children) == pytest.approx(100.0)


def test_shares_sum_to_100(panel):
    assert sum(r.share_pct for r in M.maker_share(panel).collect()) == pytest.approx(100.0)
    assert sum(r.share_pct for r in M.share_of_total(panel, "vehicle_type").collect()) == pytest.approx(100.0)


def test_explicit_comparisons(panel):
    trend = C.compare_makers_trend(panel, ["A", "C", "nobody"]).collect()
    assert {r.maker for r in trend} == {"A", "C"}
    metrics = {r.maker: r for r in C.compare_makers_metrics(panel, ["A", "B"]).collect()}
    assert metrics["B"].avg_growth == -50.0 and metrics["A"].categories == 2
    makers = C.year_changes(panel, [2021, 2023], metric="makers").collect()[0]
    assert (makers.period, makers.change, makers.change_pct) == ("2021 → 2023", 0.0, 0.0)
    mean = C.year_changes(panel, [2023, 2022], metric="mean").collect()[0]
    assert mean.period == "2023 → 2022" and mean.change == pytest.approx(230 / 3 - 95 / 4)
    with pytest.raises(ValueError):
        C.year_changes(panel, metric="median")


def test_drill_down_for_a_named_maker(panel):
    rows = {r.vehicle_type: r for r in SC.maker_portfolio(panel, "A").collect()}
    assert rows["2W"].volume == 250 and rows["2W"].share_pct == pytest.approx(250 / 300 * 100)
    trend = SC.maker_trend(panel, "B").orderBy("year_quarter").collect()
    assert [(r.year_quarter, r.volume) for r in trend] == [("2021-Q1", 80.0), ("2023-Q1", 40.0), ("2023-Q3", 0.0)]
    assert SC.maker_trend(panel, "nobody").count() == 0


def test_empty_input_gives_empty_or_null(spark, panel):
    empty = panel.where(F.lit(False))
    from regpanel.operators import growth as G
    from regpanel.operators import rankings as K
    from regpanel.operators import reports as R

    assert K.leading_maker(empty).count() == 0
    assert M.latest_year_total(empty).count() == 0
    kpi = R.kpi_summary(empty).collect()[0]
    assert kpi.total_registrations is None and kpi.leading_maker is None
    assert G.avg_qoq_growth(empty).collect()[0].direction is None
    assert M.hhi(empty).collect()[0].hhi is None
    assert M.new_entrants(empty).collect()[0].entrants is None

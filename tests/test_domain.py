"""Seasonality and regional volume on hand-made rows."""

from __future__ import annotations

import pytest

from regpanel.operators.regions import region_category_volume
from regpanel.operators.seasonality import category_seasonality
from tests.fixtures import panel_frame, text_frame


def test_seasonality_uses_complete_years_only(spark):
    rows = []
    for year, qs in ((2021, [10, 20, 30, 40]), (2022, [20, 20, 20, 40]), (2023, [50, 50, 50, 0])):
        for q, v in enumerate(qs, start=1):
            rows.append(("A", "2W", year, q, v, None))
    got = {r.quarter: r for r in category_seasonality(panel_frame(spark, rows)).collect()}
    assert got[1].years == 2
    assert got[1].avg_share_pct == pytest.approx((10 + 20) / 2)
    assert got[4].seasonal_index == pytest.approx(((40 / 100) + (40 / 100)) / 2 * 4)
    assert sum(r.avg_share_pct for r in got.values()) == pytest.approx(100.0)


def test_region_volume_counts_every_line(spark):
    # Made-up lines: padded and missing regions, a repeated line and a dropped line.
    header = ["state", "maker", "vehicle_type", "year", "jan", "feb"]
    rows = [
        [" RG01", "A", "2W", "2023", "1,000", "5"],
        ["RG01", "A", "2W", "2023", "1,000", "5"],
        [None, "B", "2W", "2023", "7", ""],
        ["", "B", "2W", "2023", "3", "x"],
        ["RG02", None, "2W", "2023", "9", "9"],
    ]
    got = {(r.region, r.vehicle_type): (r.volume, r.lines) for r in region_category_volume(text_frame(spark, header, rows)).collect()}
    assert got == {("RG01", "2W"): (2010.0, 2), (None, "2W"): (10.0, 2)}

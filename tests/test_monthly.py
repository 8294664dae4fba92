"""The monthly growth profile against values worked out by hand."""

from __future__ import annotations

import pytest

from regpanel.operators.monthly import monthly_growth_profile


def test_monthly_growth_profile(spark):
    # made-up growth values; NaN, infinite and missing ones do not count
    rows = [("2W", 10.0), ("\u00a02W ", 20.0), ("2W", float("nan")), ("3W", 5.0), ("4W", -30.0), ("4W", 30.0), ("4W", 0.0)]
    rows += [("LMV", 1.0), ("LMV", 1.0), ("HGV", float("inf")), ("HGV", None), (" ", 4.0), (None, 4.0)]
    result = monthly_growth_profile(spark.createDataFrame(rows, "vehicle_type string, mom_growth_pct double"))
    assert [tuple(r) for r in result.orderBy("position").collect()] == [
        (1, "LMV", 2, 1.0, 0.0, 100.0, "green"),
        (2, "2W", 2, 15.0, pytest.approx(50**0.5), 100.0, "green"),
        (3, "4W", 3, 0.0, 30.0, pytest.approx(100 / 3), "red"),
        (4, "3W", 1, 5.0, None, 100.0, "red"),
    ]

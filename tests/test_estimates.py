"""Approximate profiles against exact counts, and the forecast against a direct fit."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from regpanel import schema as S
from regpanel.operators.approx import approx_distinct_makers_by_category, approx_growth_quantiles_by_category
from regpanel.operators.forecast import forecast_backtest, registration_forecast
from regpanel.operators.ingest import wide_to_quarterly
from tests.fixtures import panel_frame


def test_approx_distinct_within_five_percent(spark, odd_dir):
    panel = wide_to_quarterly(spark.read.parquet(f"{odd_dir}/registrations_wide.parquet"))
    exact = panel.groupBy(S.VEHICLE_TYPE, S.YEAR).agg(F.count_distinct(S.MAKER).alias("n"), F.count(F.lit(1)).alias("r"))
    got = approx_distinct_makers_by_category(panel).join(exact, [S.VEHICLE_TYPE, S.YEAR])
    for r in got.collect():
        assert math.floor(r.n * 0.95) <= r.approx_makers <= math.ceil(r.n * 1.05)
        assert r.rows == r.r


def test_approx_quantiles_rank_error(spark, odd_dir):
    panel = wide_to_quarterly(spark.read.parquet(f"{odd_dir}/registrations_wide.parquet"))
    values = {}
    for r in panel.where(F.col(S.GROWTH).isNotNull()).select(S.VEHICLE_TYPE, S.GROWTH).collect():
        values.setdefault(r[0], []).append(r[1])
    for r in approx_growth_quantiles_by_category(panel).collect():
        xs = sorted(values[r.vehicle_type])
        n = len(xs)
        assert r.growth_rows == n
        for p, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_forecast_matches_direct_least_squares(spark):
    # Made-up series: linear trend plus a quarter effect, then an all-zero unreported quarter.
    rows = []
    for t in range(12):
        year, q = 2020 + t // 4, t % 4 + 1
        rows.append(("A", "2W", year, q, 100 + 5 * t + (10 if q == 1 else 0), None))
        rows.append(("B", "4W", year, q, 50 - t, None))
    rows.append(("A", "2W", 2023, 1, 0, None))
    rows.append(("B", "4W", 2023, 1, 0, None))
    out = registration_forecast(panel_frame(spark, rows), horizon=2)
    got = {(r.maker, r.year, r.quarter): r.forecast_registrations for r in out.collect()}
    assert set(got) == {("A", 2023, 1), ("A", 2023, 2), ("B", 2023, 1), ("B", 2023, 2)}
    t = np.arange(12, dtype=float) + 2020 * 4
    ya = np.array([100 + 5 * i + (10 if i % 4 == 0 else 0) for i in range(12)], dtype=float)
    b, a = np.polyfit(t, ya, 1)
    resid = ya - (a + b * t)
    season = {q: resid[[i for i in range(12) if i % 4 == q - 1]].mean() for q in (1, 2)}
    for h, q in ((1, 1), (2, 2)):
        tt = 2023 * 4 + h - 1
        assert abs(got[("A", 2023, q)] - (a + b * tt + season[q])) < 1e-6
    assert abs(got[("B", 2023, 1)] - (50 - 12)) < 1e-6


def test_backtest_beats_naive_on_trending_seasonal_series(spark):
    # Made-up series with trend and a strong first-quarter peak; the last quarters are held out.
    rows = []
    for t in range(20):
        year, q = 2019 + t // 4, t % 4 + 1
        rows.append(("A", "2W", year, q, 200 + 8 * t + (60 if q == 1 else 0), None))
        rows.append(("B", "2W", year, q, 90 + 3 * t + (20 if q == 3 else 0), None))
    r = forecast_backtest(panel_frame(spark, rows), horizon=4).collect()[0]
    assert r.points == 8
    assert r.mae < r.naive_mae / 2


def test_backtest_on_real_panel_is_scored(spark, odd_dir):
    panel = wide_to_quarterly(spark.read.parquet(f"{odd_dir}/registrations_wide.parquet"))
    rows = forecast_backtest(panel).collect()
    assert rows and all(r.points > 0 and r.mae >= 0 for r in rows)

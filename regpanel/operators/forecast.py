"""Quarterly registration forecasts per series from the panel history, and their backtest.

Each series (maker, category) gets a least-squares linear trend over its quarter index
plus an additive quarter-of-year effect (the mean residual of that quarter), both
computed with grouped sums, so the fit is a pair of aggregations and one join and
never gathers a series in one place. Forecasts start after the last quarter with any
positive volume in the panel: trailing quarters that no export has reported yet (all
zero) are not history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regpanel import schema as S
from regpanel.operators.ingest import period_label

SERIES = [S.MAKER, S.VEHICLE_TYPE]


def _indexed(panel: DataFrame) -> DataFrame:
    t = (F.col(S.YEAR) * F.lit(4) + F.col(S.QUARTER) - F.lit(1)).cast("double")
    return panel.select(*SERIES, S.QUARTER, t.alias("_t"), F.col(S.REGISTRATIONS).alias("_y"))


def last_reported_quarter(panel: DataFrame) -> Column:
    """Quarter index (year * 4 + quarter - 1) of the last quarter with positive total
    volume, as a scalar subquery."""
    totals = _indexed(panel).groupBy("_t").agg(F.sum("_y").alias("_v"))
    return totals.where(F.col("_v") > 0).agg(F.max("_t")).scalar()


def _history(indexed: DataFrame, origin: Column, window: int | None) -> DataFrame:
    """Rows up to ``origin``; only the last ``window`` quarters when a window is given."""
    rows = indexed.where(F.col("_t") <= origin)
    return rows if window is None else rows.where(F.col("_t") > origin - F.lit(float(window)))


def _fit(history: DataFrame, seasonal_min_quarters: int) -> tuple[DataFrame, DataFrame]:
    """Per-series trend (``_a + _b * t``, ``_n`` points, last value ``_last``) and quarter effects."""
    sums = history.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("_t").alias("_st"),
        F.sum("_y").alias("_sy"),
        F.sum(F.col("_t") * F.col("_t")).alias("_stt"),
        F.sum(F.col("_t") * F.col("_y")).alias("_sty"),
        F.max_by("_y", "_t").alias("_last"),
    )
    n, st, sy, stt, sty = (F.col(c) for c in ("_n", "_st", "_sy", "_stt", "_sty"))
    denom = n * stt - st * st
    slope = F.when(denom != 0, (n * sty - st * sy) / denom).otherwise(F.lit(0.0))
    fit = sums.select(*SERIES, "_n", "_last", slope.alias("_b"), "_sy", "_st").select(
        *SERIES, "_n", "_last", "_b", ((F.col("_sy") - F.col("_b") * F.col("_st")) / F.col("_n")).alias("_a")
    )
    resid = history.join(fit, SERIES).select(
        *SERIES, S.QUARTER, (F.col("_y") - (F.col("_a") + F.col("_b") * F.col("_t"))).alias("_r"), "_n"
    )
    season = (
        resid.where(F.col("_n") >= seasonal_min_quarters)
        .groupBy(*SERIES, S.QUARTER)
        .agg(F.avg("_r").alias("_s"))
    )
    return fit, season


def _project(fit: DataFrame, season: DataFrame, origin: Column, horizon: int) -> DataFrame:
    steps = F.sequence(F.lit(1), F.lit(horizon))
    future = fit.select(*SERIES, "_n", "_a", "_b", "_last", F.explode(steps).alias("_h")).withColumn(
        "_t", origin + F.col("_h")
    )
    future = future.withColumn(S.YEAR, F.floor(F.col("_t") / 4).cast("int")).withColumn(
        S.QUARTER, (F.col("_t") - F.col(S.YEAR) * 4 + 1).cast("int")
    )
    out = future.join(season, [*SERIES, S.QUARTER], "left")
    value = F.col("_a") + F.col("_b") * F.col("_t") + F.coalesce(F.col("_s"), F.lit(0.0))
    return out.withColumn("_f", F.greatest(value, F.lit(0.0)))


def registration_forecast(
    panel: DataFrame, horizon: int = 4, seasonal_min_quarters: int = 8, history_window: int | None = None
) -> DataFrame:
    """Forecast registrations for the ``horizon`` quarters after the panel's last reported quarter.

    Columns: maker, vehicle_type, year, quarter, year_quarter, forecast_registrations
    (never below 0), trend_per_quarter, history_quarters. Series with one quarter of
    history get a flat forecast; the quarter effect is used once a series has at least
    ``seasonal_min_quarters`` quarters.
    """
    if horizon < 1:
        raise ValueError("horizon must be at least 1")
    origin = last_reported_quarter(panel)
    history = _history(_indexed(panel), origin, history_window)
    fit, season = _fit(history, seasonal_min_quarters)
    out = _project(fit, season, origin, horizon)
    return out.select(
        *SERIES,
        S.YEAR,
        S.QUARTER,
        period_label(S.YEAR, S.QUARTER).alias(S.YEAR_QUARTER),
        F.col("_f").alias("forecast_registrations"),
        F.col("_b").alias("trend_per_quarter"),
        F.col("_n").cast("bigint").alias("history_quarters"),
    )


def forecast_backtest(
    panel: DataFrame, horizon: int = 4, seasonal_min_quarters: int = 8, history_window: int | None = None
) -> DataFrame:
    """Held-out accuracy of the forecast per category.

    The model is fitted on history up to ``horizon`` quarters before the last reported
    quarter and scored on those held-out quarters, next to a naive forecast that repeats
    each series' last value. Columns: vehicle_type, points, mae, naive_mae, mape (over
    actuals above 0), bias (mean forecast minus actual).
    """
    if horizon < 1:
        raise ValueError("horizon must be at least 1")
    indexed = _indexed(panel)
    end = last_reported_quarter(panel)
    origin = end - F.lit(float(horizon))
    fit, season = _fit(_history(indexed, origin, history_window), seasonal_min_quarters)
    forecast = _project(fit, season, origin, horizon)
    actual = indexed.where((F.col("_t") > origin) & (F.col("_t") <= end)).select(*SERIES, "_t", F.col("_y").alias("_a_y"))
    scored = forecast.join(actual, [*SERIES, "_t"])
    err = F.col("_f") - F.col("_a_y")
    return scored.groupBy(S.VEHICLE_TYPE).agg(
        F.count(F.lit(1)).alias("points"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(F.abs(F.col("_last") - F.col("_a_y"))).alias("naive_mae"),
        F.avg(F.when(F.col("_a_y") > 0, F.abs(err) / F.col("_a_y") * F.lit(100.0))).alias("mape"),
        F.avg(err).alias("bias"),
    )

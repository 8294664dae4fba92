"""Approximate profiling and forecasting jobs over the whole panel P."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regpanel.operators.approx import approx_distinct_makers_by_category as approx_makers
from regpanel.operators.approx import approx_growth_quantiles_by_category as approx_quantiles
from regpanel.operators.coherent import coherent_forecast as forecast_all_levels
from regpanel.operators.forecast import forecast_backtest as backtest
from regpanel.operators.forecast import registration_forecast as forecast
from regpanel.plans.inputs import lines, panel


def approx_distinct_makers_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct makers and exact rows per category and year."""
    return approx_makers(panel(spark, tables_dir))


def approx_growth_quantiles_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of growth per category."""
    return approx_quantiles(panel(spark, tables_dir))


def registration_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-quarter registration forecast per maker and category."""
    return forecast(panel(spark, tables_dir), horizon=4)


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy of the four-quarter forecast per category, against a naive forecast."""
    return backtest(panel(spark, tables_dir), horizon=4)


def coherent_forecast(spark: SparkSession, tables_dir: str, horizon: int = 4, held_back: int = 0) -> DataFrame:
    """Forecasts of the market, its categories, makers and regions that add up."""
    return forecast_all_levels(lines(spark, tables_dir), horizon, held_back)

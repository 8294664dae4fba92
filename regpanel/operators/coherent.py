"""Forecasts for the whole market, its categories, makers and regions that add up."""

from __future__ import annotations

from functools import reduce
from statistics import mean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regpanel import schema as S
from regpanel.operators.arrivals import STATE, by_quarter, reported_quarters

#: Quarters that the seasons are learned from, and those that show today's shares of makers and regions.
SEASON_QUARTERS, SHARE_QUARTERS = 12, 2
#: Yearly growth beyond these factors is not carried on.
GROWTH_LIMITS = (0.5, 2.0)


def _number(year: Column, quarter: Column) -> Column:
    """Quarters since year 0."""
    return year.cast("long") * 4 + quarter - 1


def season_factors(totals: dict[int, float], last: int, horizon: int) -> list[float]:
    """How the next quarters compare with the mean quarter of the last year, from the market's totals per quarter number.

    Each factor is the usual share of that quarter in its year, times half a year's growth: the
    middle of the last year is a year before the middle of the next, but growth fades.
    """
    years = [[totals.get(last - 4 * back - 3 + i, 0.0) for i in range(4)] for back in range(SEASON_QUARTERS // 4)]
    known = [year for back, year in enumerate(years) if last - 4 * back - 3 in totals and min(year) >= 0 < sum(year)]
    shares = [mean(year[i] / mean(year) for year in known) if known else 1.0 for i in range(4)]
    growth = sum(years[0]) / sum(years[1]) if len(known) > 1 and known[:2] == years[:2] else 1.0
    growth = min(max(growth, GROWTH_LIMITS[0]), GROWTH_LIMITS[1])
    return [shares[step % 4] * growth**0.5 for step in range(horizon)]


def coherent_forecast(lines: DataFrame, horizon: int = 4, held_back: int = 0) -> DataFrame:
    """Registrations expected in the ``horizon`` quarters after the last reported one, at every level.

    ``lines`` are the line totals of the wide export. Per quarter there is a row for the market
    (``level`` total), each category (vehicle_type), and each maker and region (state) in a
    category, with its ``name``. Makers add up to their category, so do regions, and categories
    to the market. ``held_back`` leaves out the last reported quarters, to test the forecast on them.

    A category is expected to sell its mean quarter of the last year, changed by the season and
    half the growth of the whole market, which single categories are too noisy to show. It is
    then split by the shares of the last two quarters; a category that sold nothing in them is
    split evenly. Only the market's last twelve quarter totals go to the driver.
    """
    if horizon < 1:
        raise ValueError("horizon must be at least 1")
    reported = reported_quarters(lines)
    last = reported.agg(F.max(_number(F.col(S.YEAR), F.col(S.QUARTER)))).first()[0]
    last = None if last is None else last - held_back
    rows = by_quarter(lines, lambda q: {"v": F.col(f"q{q}")}, STATE, *S.SERIES_KEYS, S.YEAR)
    rows = rows.withColumn("ago", F.lit(last) - _number(F.col(S.YEAR), F.col(S.QUARTER)))
    recent = rows.where(F.col("ago").between(0, SEASON_QUARTERS - 1)).groupBy("ago").agg(F.sum("v").alias("v"))
    totals = {last - row.ago: row.v for row in recent.collect()}
    factors = season_factors(totals, last, horizon) if totals else [0.0] * horizon
    next_quarters = [
        F.struct(F.lit((last or 0) + step).alias("t"), F.lit(float(factor)).alias("factor")) for step, factor in enumerate(factors, 1)
    ]

    within = lambda quarters: F.sum(F.when(F.col("ago").between(0, quarters - 1), F.col("v")).otherwise(0.0))
    category = rows.groupBy(S.VEHICLE_TYPE).agg((within(4) / max(min(len(totals), 4), 1)).alias("mean"))
    category = category.select(S.VEHICLE_TYPE, F.greatest("mean", F.lit(0.0)).alias("mean"), F.inline(F.array(*next_quarters)))
    category = category.select(S.VEHICLE_TYPE, "t", (F.col("mean") * F.col("factor")).alias("forecast"))

    def split(level: str) -> DataFrame:
        parts = rows.groupBy(S.VEHICLE_TYPE, F.col(level).alias("name"))
        parts = parts.agg(F.greatest(within(SHARE_QUARTERS), F.lit(0.0)).alias("part"))
        whole = parts.groupBy(S.VEHICLE_TYPE).agg(F.sum("part").alias("whole"), F.count("*").alias("names"))
        share = F.when(F.col("whole") > 0, F.col("part") / F.col("whole")).otherwise(1 / F.col("names"))
        joined = parts.join(whole, S.VEHICLE_TYPE).join(category, S.VEHICLE_TYPE)
        return joined.select(F.lit(level).alias("level"), S.VEHICLE_TYPE, "name", "t", (F.col("forecast") * share).alias("forecast"))

    nothing = F.lit(None).cast("string")
    market = category.groupBy("t").agg(F.sum("forecast").alias("forecast"))
    levels = [
        market.select(F.lit("total").alias("level"), nothing.alias(S.VEHICLE_TYPE), nothing.alias("name"), "t", "forecast"),
        category.select(F.lit(S.VEHICLE_TYPE).alias("level"), S.VEHICLE_TYPE, nothing.alias("name"), "t", "forecast"),
        split(S.MAKER),
        split(STATE),
    ]
    year = F.floor(F.col("t") / 4).cast("int")
    return reduce(DataFrame.unionByName, levels).select(
        "level", S.VEHICLE_TYPE, "name", year.alias(S.YEAR), (F.col("t") % 4 + 1).cast("int").alias(S.QUARTER), "forecast"
    )

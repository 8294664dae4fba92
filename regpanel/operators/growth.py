"""Growth statistics over the (filtered) panel.

Quarter-over-quarter growth is a panel column computed on the unfiltered series;
these operators summarise it or compute growth of aggregated volumes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regpanel import schema as S
from regpanel.functions import growth_direction, momentum_band, round_half_even, volatility_colour
from regpanel.operators.common import grouped, with_position
from regpanel.operators.filters import growth_rows

def _g():
    """The growth column."""
    return F.col(S.GROWTH)


def avg_qoq_growth(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unweighted mean of growth over growth rows, their number, and the direction."""
    out = grouped(df, by).agg(F.avg(_g()).alias("avg_qoq_growth_pct"), F.count(_g()).alias("growth_rows"))
    return out.withColumn("direction", growth_direction("avg_qoq_growth_pct"))


def growth_momentum(df: DataFrame) -> DataFrame:
    """Percentage of growth rows strictly above 0 and its momentum band; one row."""
    out = df.agg(
        (F.try_divide(F.count_if(_g() > 0).cast("double"), F.when(F.count(_g()) > 0, F.count(_g()))) * F.lit(100.0)).alias(
            "positive_pct"
        )
    )
    return out.withColumn("band", momentum_band("positive_pct"))


def growth_stats(df: DataFrame, key: str) -> DataFrame:
    return growth_rows(df).groupBy(key).agg(
        F.avg(_g()).alias("avg_growth"),
        F.stddev_samp(_g()).alias("volatility"),
        F.count(_g()).alias("growth_rows"),
    )


def category_volatility(df: DataFrame) -> DataFrame:
    """Sample deviation of growth per category with its colour, most stable first."""
    stats = growth_stats(df, S.VEHICLE_TYPE)
    out = stats.select(S.VEHICLE_TYPE, "volatility", volatility_colour("volatility").alias("band"))
    return with_position(out, F.asc_nulls_last("volatility"), F.asc(S.VEHICLE_TYPE))


def category_growth_vs_volatility(df: DataFrame) -> DataFrame:
    """Mean and sample deviation of growth per category, rounded to 2 decimals (half even)."""
    stats = growth_stats(df, S.VEHICLE_TYPE)
    return stats.select(
        S.VEHICLE_TYPE,
        round_half_even("avg_growth", 2).alias("avg_growth"),
        round_half_even("volatility", 2).alias("volatility"),
    )


def period_growth(df: DataFrame, keys: Sequence[str], period: str, value: str = S.REGISTRATIONS) -> DataFrame:
    """Sums ``value`` by ``keys`` and ``period`` and adds the growth over the previous period present.

    ``previous_volume`` is the total of the nearest earlier period of the same keys (gaps
    are bridged); growth is ``(volume / previous - 1) * 100``, null when the previous
    total is missing or 0. The window holds one key's periods, a fixed small domain.
    """
    totals = df.groupBy(*keys, period).agg(F.sum(value).alias("volume"))
    w = Window.partitionBy(*keys).orderBy(period) if keys else Window.orderBy(period)
    prev = F.lag("volume").over(w)
    return totals.withColumn("previous_volume", prev).withColumn(
        "growth_pct",
        (F.try_divide(F.col("volume"), F.when(F.col("previous_volume") != 0, F.col("previous_volume"))) - F.lit(1.0))
        * F.lit(100.0),
    )


def yoy_growth_by_category(df: DataFrame) -> DataFrame:
    """Yearly volume per category and its growth over the category's previous year present."""
    out = period_growth(df, [S.VEHICLE_TYPE], S.YEAR)
    return out.select(S.VEHICLE_TYPE, S.YEAR, "volume", "previous_volume", F.col("growth_pct").alias("yoy_growth_pct"))


def grouped_qoq_growth(df: DataFrame) -> DataFrame:
    """Quarterly volume per category and its growth over the previous quarter present."""
    out = period_growth(df, [S.VEHICLE_TYPE], S.YEAR_QUARTER)
    return out.select(
        S.VEHICLE_TYPE, S.YEAR_QUARTER, "volume", "previous_volume", F.col("growth_pct").alias("qoq_growth_pct")
    )


def growth_series_qoq(df: DataFrame) -> DataFrame:
    """Every growth observation as it is, for the growth chart."""
    return growth_rows(df).select(S.MAKER, S.VEHICLE_TYPE, S.YEAR_QUARTER, S.GROWTH)


def growth_series_yoy(df: DataFrame) -> DataFrame:
    """Category year-over-year growth where it is defined, for the growth chart."""
    yoy = yoy_growth_by_category(df)
    return yoy.where(F.col("yoy_growth_pct").isNotNull()).select(S.VEHICLE_TYPE, S.YEAR, "yoy_growth_pct")


def growth_histogram(df: DataFrame, bins: int = 30) -> DataFrame:
    """Counts of growth values per category on ``bins`` shared equal-width bins.

    The bounds are the global minimum and maximum growth (one small aggregate); the
    maximum falls in the last bin, and when all values are equal everything is in bin 1.
    """
    if bins < 1:
        raise ValueError("bins must be at least 1")
    rows = growth_rows(df)
    bounds = rows.select(F.struct(F.min(_g()).alias("lo"), F.max(_g()).alias("hi"))).scalar()
    lo, hi = bounds["lo"], bounds["hi"]
    width = (hi - lo) / F.lit(float(bins))
    b = F.when(hi == lo, F.lit(1)).otherwise(
        F.least(F.floor((_g() - lo) / width).cast("int") + F.lit(1), F.lit(bins))
    )
    counts = rows.select(S.VEHICLE_TYPE, b.alias("bin")).groupBy(S.VEHICLE_TYPE, "bin").agg(F.count(F.lit(1)).alias("rows"))
    start = F.when(hi == lo, lo).otherwise(lo + (F.col("bin") - 1) * width)
    end = F.when(hi == lo, lo).otherwise(lo + F.col("bin") * width)
    return counts.select(S.VEHICLE_TYPE, "bin", start.alias("bin_start"), end.alias("bin_end"), "rows")


def latest_yoy(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Volume of the latest year against calendar year minus one.

    ``yoy_growth_pct`` is null when the previous calendar year has no rows (no gap is
    bridged), 0 when its volume is not positive, else the percent change. One row per
    group of ``by`` (one row in total when ``by`` is empty).
    """
    yearly = df.groupBy(*by, S.YEAR).agg(F.sum(S.REGISTRATIONS).alias("volume"))
    prior = yearly.select(*by, (F.col(S.YEAR) + 1).alias(S.YEAR), F.col("volume").alias("previous_volume"))
    paired = yearly.join(prior, [*by, S.YEAR], "left")
    latest = grouped(paired, by).agg(
        F.max(S.YEAR).alias("latest_year"),
        F.max_by(F.struct("volume", "previous_volume"), S.YEAR).alias("_latest"),
    )
    prev = F.col("_latest.previous_volume")
    growth = (
        F.when(prev.isNull(), F.lit(None).cast("double"))
        .when(prev <= 0, F.lit(0.0))
        .otherwise((F.col("_latest.volume") - prev) / prev * F.lit(100.0))
    )
    return latest.select(
        *by,
        "latest_year",
        F.col("_latest.volume").alias("latest_volume"),
        prev.alias("previous_volume"),
        growth.alias("yoy_growth_pct"),
    )

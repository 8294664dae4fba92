"""Top-k rankings and leaders. Ties always break on ascending names, then periods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regpanel import schema as S
from regpanel.functions import safe_pct
from regpanel.operators.common import total_volume, with_position
from regpanel.operators.filters import growth_rows, largest_makers
from regpanel.operators.market import category_volumes

def _g():
    """The growth column."""
    return F.col(S.GROWTH)


def top_makers(df: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` makers of largest volume with their rank (1 = largest)."""
    top = largest_makers(df, n)
    return with_position(top, F.desc("volume"), F.asc(S.MAKER)).select("position", S.MAKER, "volume")


def leading_category(df: DataFrame) -> DataFrame:
    """The category of largest volume with its volume and unrounded share; no row when empty."""
    total = total_volume(df)
    top = category_volumes(df).orderBy(F.desc("volume"), F.asc(S.VEHICLE_TYPE)).limit(1)
    return top.select(S.VEHICLE_TYPE, "volume", safe_pct("volume", total).alias("share_pct"))


def leading_maker(df: DataFrame) -> DataFrame:
    """The maker of largest volume with its volume and unrounded share; no row when empty."""
    total = total_volume(df)
    top = largest_makers(df, 1)
    return top.select(S.MAKER, "volume", safe_pct("volume", total).alias("share_pct"))


def fastest_growing_category(df: DataFrame) -> DataFrame:
    """The category with the highest mean growth and the number of growth rows it averages."""
    stats = growth_rows(df).groupBy(S.VEHICLE_TYPE).agg(F.avg(_g()).alias("avg_growth"), F.count(_g()).alias("growth_rows"))
    return stats.orderBy(F.desc("avg_growth"), F.asc(S.VEHICLE_TYPE)).limit(1)


def peak_quarter(df: DataFrame) -> DataFrame:
    """The quarter label with the largest total volume, ties to the earliest."""
    totals = df.groupBy(S.YEAR_QUARTER).agg(F.sum(S.REGISTRATIONS).alias("volume"))
    return totals.orderBy(F.desc("volume"), F.asc(S.YEAR_QUARTER)).limit(1)


def peak_year(df: DataFrame) -> DataFrame:
    """The year with the largest total volume, ties to the earliest."""
    totals = df.groupBy(S.YEAR).agg(F.sum(S.REGISTRATIONS).alias("volume"))
    return totals.orderBy(F.desc("volume"), F.asc(S.YEAR)).limit(1)


def top_growth_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` highest single growth observations; a maker may repeat."""
    order = [F.desc(S.GROWTH), F.asc(S.MAKER), F.asc(S.VEHICLE_TYPE), F.asc(S.YEAR), F.asc(S.QUARTER)]
    top = growth_rows(df).orderBy(*order).limit(n)
    return with_position(top, *order).select("position", S.MAKER, S.VEHICLE_TYPE, S.YEAR_QUARTER, S.GROWTH)


def consistent_growers(df: DataFrame, n: int = 5) -> DataFrame:
    """Makers ranked by ``mean / (deviation + 1)`` of their growth; null scores rank last."""
    stats = growth_rows(df).groupBy(S.MAKER).agg(F.avg(_g()).alias("avg_growth"), F.stddev_samp(_g()).alias("volatility"))
    scored = stats.withColumn("score", F.col("avg_growth") / (F.col("volatility") + F.lit(1.0)))
    order = [F.desc_nulls_last("score"), F.asc(S.MAKER)]
    top = scored.orderBy(*order).limit(n)
    return with_position(top, *order).select("position", S.MAKER, "avg_growth", "volatility", "score")


def growth_leaders(df: DataFrame, n: int = 10, min_obs: int = 2) -> DataFrame:
    """Makers with at least ``min_obs`` growth rows, ranked by mean growth."""
    stats = growth_rows(df).groupBy(S.MAKER).agg(F.avg(_g()).alias("avg_growth"), F.count(_g()).alias("growth_rows"))
    order = [F.desc("avg_growth"), F.asc(S.MAKER)]
    top = stats.where(F.col("growth_rows") >= min_obs).orderBy(*order).limit(n)
    return with_position(top, *order).select("position", S.MAKER, "avg_growth", "growth_rows")


def top_makers_with_growth(df: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` largest makers, keeping those with at least one growth row.

    Volume and growth-row count come from one aggregation; the cut happens before the
    growth test, so the result may have fewer than ``n`` rows.
    """
    stats = df.groupBy(S.MAKER).agg(F.sum(S.REGISTRATIONS).alias("volume"), F.count(_g()).alias("_growth_rows"))
    top = stats.orderBy(F.desc("volume"), F.asc(S.MAKER)).limit(n)
    return top.where(F.col("_growth_rows") > 0).select(S.MAKER, "volume")

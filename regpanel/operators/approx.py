"""Approximate profiles for very large panels: sketches instead of exact distinct sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regpanel import schema as S
from regpanel.operators.filters import growth_rows


def approx_distinct_makers_by_category(panel: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per category and year: an estimate of the distinct makers (HyperLogLog++, relative
    standard deviation ``rsd``) and the exact row count.

    The sketches merge map-side, so no maker list is ever gathered in one task.
    """
    return panel.groupBy(S.VEHICLE_TYPE, S.YEAR).agg(
        F.approx_count_distinct(S.MAKER, rsd).alias("approx_makers"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_growth_quantiles_by_category(panel: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per category: the number of growth rows and approximate 50th and 90th percentiles.

    ``percentile_approx`` keeps a mergeable summary whose rank error is at most
    ``n / accuracy``.
    """
    g = F.col(S.GROWTH)
    stats = growth_rows(panel).groupBy(S.VEHICLE_TYPE).agg(
        F.count(g).alias("growth_rows"),
        F.percentile_approx(g, [0.5, 0.9], accuracy).alias("_q"),
    )
    return stats.select(S.VEHICLE_TYPE, "growth_rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))

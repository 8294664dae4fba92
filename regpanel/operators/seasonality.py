"""Seasonal profile of registrations per vehicle category and calendar quarter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regpanel import schema as S


def complete_years(df: DataFrame) -> DataFrame:
    """Years in which all four quarters have positive total volume (one row per year).

    A year still being reported (its later quarters all zero) is not complete.
    """
    quarters = df.groupBy(S.YEAR, S.QUARTER).agg(F.sum(S.REGISTRATIONS).alias("_v"))
    return quarters.groupBy(S.YEAR).agg(F.count_if(F.col("_v") > 0).alias("_n")).where(F.col("_n") == 4).select(S.YEAR)


def category_seasonality(df: DataFrame) -> DataFrame:
    """Per category and quarter: the mean share of that quarter in the category's yearly
    volume over complete years, as a percentage and as an index (1.0 = an average quarter).

    Columns: vehicle_type, quarter, avg_share_pct, seasonal_index, years. Years where the
    category's volume is not positive are left out of its mean.
    """
    years = complete_years(df)
    kept = df.join(F.broadcast(years), S.YEAR, "left_semi")
    per_q = kept.groupBy(S.VEHICLE_TYPE, S.YEAR, S.QUARTER).agg(F.sum(S.REGISTRATIONS).alias("_q"))
    per_y = kept.groupBy(S.VEHICLE_TYPE, S.YEAR).agg(F.sum(S.REGISTRATIONS).alias("_y"))
    shares = per_q.join(per_y, [S.VEHICLE_TYPE, S.YEAR]).where(F.col("_y") > 0).select(
        S.VEHICLE_TYPE, S.YEAR, S.QUARTER, (F.col("_q") / F.col("_y") * F.lit(100.0)).alias("_share")
    )
    out = shares.groupBy(S.VEHICLE_TYPE, S.QUARTER).agg(
        F.avg("_share").alias("avg_share_pct"), F.count(F.lit(1)).alias("years")
    )
    return out.select(
        S.VEHICLE_TYPE,
        S.QUARTER,
        "avg_share_pct",
        (F.col("avg_share_pct") * F.lit(4.0) / F.lit(100.0)).alias("seasonal_index"),
        "years",
    )

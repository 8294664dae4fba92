"""Growth statistics of the monthly metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regpanel import schema as S
from regpanel.functions.bands import volatility_colour
from regpanel.functions.text import trim_unicode


def monthly_growth_profile(metrics: DataFrame) -> DataFrame:
    """Month-over-month growth per vehicle category, most stable category first.

    Uses ``mom_growth_pct`` as delivered, on every line where it is a finite number. Lines
    without a category are left out, repeated lines count as often as they occur. The
    ``volatility`` is the sample standard deviation; a category with one growth value has
    none and comes last. Positions are numbered over one row per category.
    """
    growth = F.col("mom_growth_pct").cast("double")
    rows = metrics.select(trim_unicode(S.VEHICLE_TYPE).alias(S.VEHICLE_TYPE), growth.alias("growth"))
    rows = rows.where((F.col(S.VEHICLE_TYPE) != "") & (F.abs("growth") < float("inf")))
    stats = rows.groupBy(S.VEHICLE_TYPE).agg(
        F.count("*").alias("growth_rows"),
        F.avg("growth").alias("avg_growth"),
        F.when(F.count("*") > 1, F.stddev_samp("growth")).alias("volatility"),
        (F.avg(F.when(F.col("growth") > 0, 1.0).otherwise(0.0)) * 100).alias("positive_pct"),
    )
    order = Window.orderBy(F.col("volatility").asc_nulls_last(), S.VEHICLE_TYPE)
    return stats.withColumn("band", volatility_colour("volatility")).select(
        F.row_number().over(order).alias("position"), *stats.columns, "band"
    )

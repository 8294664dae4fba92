"""Movements that stand out: shifts in market share and growth values out of line."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regpanel import schema as S
from regpanel.functions import safe_pct

#: Makes the median absolute deviation comparable to a standard deviation.
NORMAL_MAD = 1.4826


def market_share_shift(panel: DataFrame) -> DataFrame:
    """Every maker's share and rank in its category per year, and the change from the year before.

    A row stands for a maker with registrations in the category that year or the year before;
    years in which nobody has any are left out. Shares are null where the category's volume
    is 0 or missing. Each year's volumes are laid beside the next year's in one aggregation.
    Ranking sorts the makers of one category and year, one row each.
    """
    keys = [S.VEHICLE_TYPE, S.YEAR, S.MAKER]
    volumes = panel.groupBy(*keys).agg(F.sum(S.REGISTRATIONS).alias("now"))
    none = F.lit(None).cast("double")
    both = volumes.select(*keys, "now", none.alias("before")).union(
        volumes.select(S.VEHICLE_TYPE, F.col(S.YEAR) + 1, S.MAKER, none, "now")
    )
    makers = both.groupBy(*keys).agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    totals = both.groupBy(S.VEHICLE_TYPE, S.YEAR).agg(F.sum("now").alias("all_now"), F.sum("before").alias("all_before"))
    rows = makers.join(totals.where("all_now IS NOT NULL"), [S.VEHICLE_TYPE, S.YEAR])
    share = safe_pct(F.coalesce("now", F.lit(0.0)), "all_now")
    previous = safe_pct(F.coalesce("before", F.lit(0.0)), "all_before")
    order = Window.partitionBy(S.VEHICLE_TYPE, S.YEAR).orderBy(F.desc_nulls_last("now"), S.MAKER)
    return rows.select(
        *keys,
        F.coalesce("now", F.lit(0.0)).alias("volume"),
        share.alias("share_pct"),
        previous.alias("previous_share_pct"),
        (share - previous).alias("share_change"),
        F.when(F.col("now").isNotNull(), F.row_number().over(order)).alias("position"),
    )


def growth_outliers(panel: DataFrame, limit: float = 3.5, least_values: int = 8) -> DataFrame:
    """Every growth value with its distance from what is usual for its maker and category.

    ``score`` is the distance from the series' median in robust standard deviations (from
    the median absolute deviation), which single extreme values hardly move. A value is an
    ``outlier`` when the score is beyond ``limit`` either way. Series with fewer than
    ``least_values`` growth values, or with more than half of them equal, have no score. A
    window holds one series, at most four rows a year.
    """
    series = Window.partitionBy(*S.SERIES_KEYS)
    rows = panel.where(F.col(S.GROWTH).isNotNull()).select(*S.PANEL_KEYS, S.REGISTRATIONS, S.GROWTH)
    rows = rows.withColumns({"usual": F.median(S.GROWTH).over(series), "n": F.count("*").over(series)})
    rows = rows.withColumn("spread", F.median(F.abs(F.col(S.GROWTH) - F.col("usual"))).over(series) * NORMAL_MAD)
    scored = (F.col("n") >= least_values) & (F.col("spread") > 0)
    score = F.when(scored, (F.col(S.GROWTH) - F.col("usual")) / F.col("spread"))
    return rows.withColumn("score", score).select(
        *S.PANEL_KEYS,
        S.REGISTRATIONS,
        S.GROWTH,
        "usual",
        "spread",
        "score",
        F.coalesce(F.abs("score") > limit, F.lit(False)).alias("outlier"),
    )

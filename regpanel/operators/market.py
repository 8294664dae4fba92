"""Market structure: shares, concentration, hierarchy, segments and entrants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regpanel import schema as S
from regpanel.functions import concentration_band, hhi_band, round_half_even, safe_pct
from regpanel.operators.common import total_volume, with_position
from regpanel.operators.filters import largest_makers, maker_volumes



def category_volumes(df: DataFrame) -> DataFrame:
    """Volume per vehicle category."""
    return df.groupBy(S.VEHICLE_TYPE).agg(F.sum(S.REGISTRATIONS).alias("volume"))


def share_of_total(df: DataFrame, key: str) -> DataFrame:
    """Volume per value of ``key`` and its unrounded percentage of the total volume.

    The total is a scalar subquery evaluated once, so no row is paired with every other.
    """
    total = total_volume(df)
    volumes = df.groupBy(key).agg(F.sum(S.REGISTRATIONS).alias("volume"))
    return volumes.withColumn("share_pct", safe_pct("volume", total))


def category_share(df: DataFrame) -> DataFrame:
    """Volume and share per category, share rounded to one decimal (half even), largest first."""
    total = total_volume(df)
    out = category_volumes(df).withColumn("share_pct", round_half_even(safe_pct("volume", total), 1))
    return with_position(out, F.desc("volume"), F.asc(S.VEHICLE_TYPE))


def maker_share(df: DataFrame) -> DataFrame:
    """Volume per maker and its unrounded percentage of the total."""
    return share_of_total(df, S.MAKER)


def market_hierarchy(df: DataFrame) -> DataFrame:
    """Two-level tree: category totals with their share of the market, and maker totals
    within each category with their share of the category.

    The maker level joins the category totals on ``vehicle_type``; that side has one row
    per category, a small fixed set, and is broadcast.
    """
    total = total_volume(df)
    cats = category_volumes(df)
    makers = df.groupBy(S.VEHICLE_TYPE, S.MAKER).agg(F.sum(S.REGISTRATIONS).alias("volume"))
    cat_level = cats.select(
        F.lit("category").alias("level"),
        S.VEHICLE_TYPE,
        F.lit(None).cast("string").alias(S.MAKER),
        "volume",
        safe_pct("volume", total).alias("pct_of_parent"),
    )
    parent = cats.select(S.VEHICLE_TYPE, F.col("volume").alias("_parent"))
    maker_level = makers.join(F.broadcast(parent), S.VEHICLE_TYPE).select(
        F.lit("maker").alias("level"),
        S.VEHICLE_TYPE,
        S.MAKER,
        "volume",
        safe_pct("volume", "_parent").alias("pct_of_parent"),
    )
    return cat_level.unionByName(maker_level)


def top_n_concentration(df: DataFrame, n: int = 5) -> DataFrame:
    """Share of the total held by the ``n`` largest makers, with its band; one row.

    Both are null when the total is not positive.
    """
    total = total_volume(df)
    top = largest_makers(df, n).agg(F.sum("volume").alias("top_volume"))
    pct = F.when(total > 0, F.col("top_volume") / total * F.lit(100.0))
    return top.select(pct.alias("top_share_pct")).withColumn("band", concentration_band("top_share_pct"))


def hhi(df: DataFrame) -> DataFrame:
    """Herfindahl-Hirschman index ``10000 * sum((v / V)^2)`` over maker volumes, with its band."""
    total = total_volume(df)
    share = F.col("volume") / F.when(total != 0, total)
    out = maker_volumes(df).agg(F.when(total != 0, F.lit(10000.0) * F.sum(share * share)).alias("hhi"))
    return out.withColumn("band", hhi_band("hhi"))


def avg_segment_size(df: DataFrame) -> DataFrame:
    """Mean over maker-category series of each series' mean registrations; one row."""
    series = df.groupBy(S.MAKER, S.VEHICLE_TYPE).agg(F.avg(S.REGISTRATIONS).alias("_mean"))
    return series.agg(F.avg("_mean").alias("avg_segment_size"))


def new_entrants(df: DataFrame) -> DataFrame:
    """Makers present in the two most recent years and in no earlier year; one row.

    A maker qualifies exactly when its first year is one of the two largest years present,
    so one per-maker minimum replaces a set difference. Null with fewer than two years.
    """
    years = df.select(S.YEAR).distinct()
    cutoff = years.orderBy(F.desc(S.YEAR)).limit(2).agg(F.min(S.YEAR)).scalar()
    year_count = years.agg(F.count(F.lit(1))).scalar()
    first_year = df.groupBy(S.MAKER).agg(F.min(S.YEAR).alias("_first"))
    out = first_year.agg(F.count_if(F.col("_first") >= cutoff).alias("entrants"))
    return out.select(F.when(year_count >= 2, F.col("entrants")).cast("bigint").alias("entrants"))


def latest_year_total(df: DataFrame) -> DataFrame:
    """The largest year present and its volume; no row when the input is empty."""
    yearly = df.groupBy(S.YEAR).agg(F.sum(S.REGISTRATIONS).alias("volume"))
    out = yearly.agg(F.max(S.YEAR).alias("latest_year"), F.max_by("volume", S.YEAR).alias("volume"))
    return out.where(F.col("latest_year").isNotNull())


def category_trend_quarterly(df: DataFrame) -> DataFrame:
    """Volume per quarter label and category."""
    return df.groupBy(S.YEAR_QUARTER, S.VEHICLE_TYPE).agg(F.sum(S.REGISTRATIONS).alias("volume"))


def category_trend_yearly(df: DataFrame) -> DataFrame:
    """Volume per year and category."""
    return df.groupBy(S.YEAR, S.VEHICLE_TYPE).agg(F.sum(S.REGISTRATIONS).alias("volume"))

"""Headline rows and reports that combine several metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regpanel import schema as S
from regpanel.functions import growth_direction, volatility_colour
from regpanel.operators.common import first_in_group, grouped, total_volume, with_position
from regpanel.operators.growth import growth_stats, growth_momentum, latest_yoy, yoy_growth_by_category
from regpanel.operators.market import (
    avg_segment_size,
    category_volumes,
    hhi,
    latest_year_total,
    new_entrants,
    top_n_concentration,
)
from regpanel.operators.rankings import fastest_growing_category, leading_category, leading_maker
from regpanel.functions import safe_pct

KPI_COLUMNS = (
    "total_registrations",
    "latest_year",
    "yoy_growth_pct",
    "leading_category",
    "leading_category_share_pct",
    "leading_maker",
    "leading_maker_share_pct",
    "avg_qoq_growth_pct",
    "growth_direction",
    "quarter_count",
)


def _as_struct(df: DataFrame, cols: Sequence[str]) -> Column:
    """A one-row frame as a struct-valued scalar subquery."""
    return df.select(F.struct(*cols).alias("_s")).scalar()


def _leader(df: DataFrame, by: Sequence[str], key: str) -> DataFrame:
    volumes = df.groupBy(*by, key).agg(F.sum(S.REGISTRATIONS).alias("volume"))
    # Largest volume first, ties to the name sorting first.
    return first_in_group(volumes, by, [key, "volume"], [-F.col("volume"), F.col(key)], "_lead")


def kpi_summary(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The dashboard's headline row, per group of ``by`` (one row when ``by`` is empty).

    Volume truncated toward zero, latest year and its growth over the calendar year
    before, leading category and maker with shares of their truncated volumes, mean
    growth and its direction, and the number of quarter labels.
    """
    base = grouped(df, by).agg(
        F.sum(S.REGISTRATIONS).cast("bigint").alias("total_registrations"),
        F.avg(S.GROWTH).alias("avg_qoq_growth_pct"),
        F.size(F.collect_set(S.YEAR_QUARTER)).cast("bigint").alias("quarter_count"),
    )
    yoy = latest_yoy(df, by).select(*by, "latest_year", "yoy_growth_pct")
    cat = _leader(df, by, S.VEHICLE_TYPE).select(*by, F.col("_lead").alias("_cat"))
    mk = _leader(df, by, S.MAKER).select(*by, F.col("_lead").alias("_maker"))
    if by:
        joined = base.join(yoy, list(by), "left").join(cat, list(by), "left").join(mk, list(by), "left")
    else:
        joined = base.select(
            "*",
            _as_struct(yoy, ["latest_year", "yoy_growth_pct"]).alias("_yoy"),
            _as_struct(cat, ["_cat"]).alias("_c"),
            _as_struct(mk, ["_maker"]).alias("_m"),
        ).select(
            "total_registrations",
            "avg_qoq_growth_pct",
            "quarter_count",
            F.col("_yoy.latest_year").alias("latest_year"),
            F.col("_yoy.yoy_growth_pct").alias("yoy_growth_pct"),
            F.col("_c._cat").alias("_cat"),
            F.col("_m._maker").alias("_maker"),
        )
    total = F.col("total_registrations")

    def share(volume: Column) -> Column:
        return F.when(total != 0, volume.cast("bigint") / total * F.lit(100.0))

    return joined.select(
        *by,
        "total_registrations",
        "latest_year",
        "yoy_growth_pct",
        F.col(f"_cat.{S.VEHICLE_TYPE}").alias("leading_category"),
        share(F.col("_cat.volume")).alias("leading_category_share_pct"),
        F.col(f"_maker.{S.MAKER}").alias("leading_maker"),
        share(F.col("_maker.volume")).alias("leading_maker_share_pct"),
        "avg_qoq_growth_pct",
        growth_direction("avg_qoq_growth_pct").alias("growth_direction"),
        "quarter_count",
    )


def market_structure_report(df: DataFrame) -> DataFrame:
    """One row: HHI, top-five share, entrants, segment size and momentum with their bands."""
    parts = {
        "_h": _as_struct(hhi(df), ["hhi", "band"]),
        "_t": _as_struct(top_n_concentration(df, 5), ["top_share_pct", "band"]),
        "_e": _as_struct(new_entrants(df), ["entrants"]),
        "_a": _as_struct(avg_segment_size(df), ["avg_segment_size"]),
        "_g": _as_struct(growth_momentum(df), ["positive_pct", "band"]),
    }
    return df.sparkSession.range(1).select(*[c.alias(n) for n, c in parts.items()]).select(
        F.col("_h.hhi").alias("hhi"),
        F.col("_h.band").alias("hhi_band"),
        F.col("_t.top_share_pct").alias("top5_share_pct"),
        F.col("_t.band").alias("top5_band"),
        F.col("_e.entrants").alias("entrants"),
        F.col("_a.avg_segment_size").alias("avg_segment_size"),
        F.col("_g.positive_pct").alias("momentum_pct"),
        F.col("_g.band").alias("momentum_band"),
    )


def market_insights(df: DataFrame) -> DataFrame:
    """Up to five templated facts, in a fixed order, skipping those that cannot be formed:
    fastest-growing category, leading category share, leading maker volume, coverage
    (year span and maker count) and the latest year's volume."""

    def fact(frame: DataFrame, order: int, kind: str, subject: Column, value: Column) -> DataFrame:
        return frame.select(
            F.lit(order).alias("_order"),
            F.lit(kind).alias("kind"),
            subject.cast("string").alias("subject"),
            value.cast("double").alias("value"),
        )

    coverage = df.agg(
        F.min(S.YEAR).alias("_first"), F.max(S.YEAR).alias("_last"), F.count_distinct(S.MAKER).alias("_makers")
    ).where(F.col("_first").isNotNull())
    facts = [
        fact(fastest_growing_category(df), 1, "fastest_growing_category", F.col(S.VEHICLE_TYPE), F.col("avg_growth")),
        fact(leading_category(df), 2, "leading_category", F.col(S.VEHICLE_TYPE), F.col("share_pct")),
        fact(leading_maker(df), 3, "leading_maker", F.col(S.MAKER), F.col("volume")),
        fact(
            coverage,
            4,
            "coverage",
            F.concat_ws(" to ", F.col("_first").cast("string"), F.col("_last").cast("string")),
            F.col("_makers"),
        ),
        fact(latest_year_total(df), 5, "latest_year", F.col("latest_year"), F.col("volume")),
    ]
    allfacts = facts[0]
    for f in facts[1:]:
        allfacts = allfacts.unionByName(f)
    return with_position(allfacts, F.asc("_order")).select("position", "kind", "subject", "value")


def category_dashboard(df: DataFrame) -> DataFrame:
    """One row per category: volume, share, latest-year growth, mean growth, volatility
    and its colour (growth fields null when the category has no growth row)."""
    total = total_volume(df)
    latest = df.agg(F.max(S.YEAR)).scalar()
    yoy = yoy_growth_by_category(df).where(F.col(S.YEAR) == latest).select(
        S.VEHICLE_TYPE, F.col("yoy_growth_pct").alias("latest_yoy_pct")
    )
    stats = growth_stats(df, S.VEHICLE_TYPE)
    vols = category_volumes(df)
    out = vols.join(yoy, S.VEHICLE_TYPE, "left").join(stats, S.VEHICLE_TYPE, "left")
    return out.select(
        S.VEHICLE_TYPE,
        "volume",
        safe_pct("volume", total).alias("share_pct"),
        "latest_yoy_pct",
        "avg_growth",
        "volatility",
        F.when(F.col("growth_rows") > 0, volatility_colour("volatility")).alias("band"),
    )

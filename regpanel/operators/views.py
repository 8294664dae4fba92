"""Saved dashboard views applied to the panel all at once.

Each view is a selection (categories, year range, maker mode, minimum volume, growth
range). Instead of one scan per view, panel rows are paired with every view that
selects them through equi-joins on small per-view tables — (view, category) and
(view, maker) — which adaptive execution broadcasts after measuring them. The result
carries ``view_id`` and feeds the grouped forms of the summary operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regpanel import schema as S
from regpanel.operators.filters import CUSTOM_MAKERS_DEFAULT, TOP_MAKERS_DEFAULT, largest_makers
from regpanel.operators.profile import filtered_summary
from regpanel.operators.reports import KPI_COLUMNS, kpi_summary

VIEW_ID = "view_id"


def _maker_names(panel: DataFrame, n: int):
    """The ``n`` largest makers of the panel as an array-valued scalar subquery (at most n names)."""
    return largest_makers(panel, n).agg(F.collect_list(S.MAKER)).scalar()


def view_selected_rows(panel: DataFrame, views: DataFrame) -> DataFrame:
    """Every (view, panel row) pair where the view selects the row; panel columns plus ``view_id``.

    Categories: a null list selects all, an empty list none. Years: inclusive bounds
    where set. Makers: ``all``; ``top15``, the 15 largest of the whole panel; ``custom``,
    the listed makers or the 10 largest when the list is null or empty. Then
    ``registrations >= min_registrations`` and, when both bounds are set, growth in
    range or null. Rankings tie on the maker name.
    """
    mode = F.col("maker_mode")
    listed_cats = views.where(F.col("vehicle_types").isNotNull()).select(
        VIEW_ID, F.explode("vehicle_types").alias(S.VEHICLE_TYPE)
    )
    open_views = views.where(F.col("vehicle_types").isNull()).agg(F.collect_list(VIEW_ID)).scalar()
    all_cats = panel.select(S.VEHICLE_TYPE).distinct().select(F.explode(open_views).alias(VIEW_ID), S.VEHICLE_TYPE)
    view_cats = listed_cats.unionByName(all_cats).distinct()

    custom = (mode == "custom") & (F.coalesce(F.size("makers"), F.lit(0)) > 0)
    names = (
        F.when(custom, F.col("makers"))
        .when(mode == "custom", _maker_names(panel, CUSTOM_MAKERS_DEFAULT))
        .when(mode == "top15", _maker_names(panel, TOP_MAKERS_DEFAULT))
    )
    view_makers = (
        views.where(mode != "all")
        .select(VIEW_ID, F.explode(names).alias(S.MAKER))
        .distinct()
        .withColumn("_named", F.lit(True))
    )
    attrs = views.select(VIEW_ID, "year_from", "year_to", "maker_mode", "min_registrations", "growth_lo", "growth_hi")

    year = F.col(S.YEAR)
    g = F.col(S.GROWTH)
    lo, hi = F.col("growth_lo"), F.col("growth_hi")
    keep = (
        (F.col("year_from").isNull() | (year >= F.col("year_from")))
        & (F.col("year_to").isNull() | (year <= F.col("year_to")))
        & (F.col(S.REGISTRATIONS) >= F.col("min_registrations"))
        & (lo.isNull() | hi.isNull() | g.between(lo, hi) | g.isNull())
    )
    paired = panel.join(F.broadcast(view_cats), S.VEHICLE_TYPE).join(F.broadcast(attrs), VIEW_ID).where(keep)
    named = paired.join(view_makers, [VIEW_ID, S.MAKER], "left").where((mode == "all") | F.col("_named"))
    return named.select(VIEW_ID, *[c for c in panel.columns])


def view_filtered_summaries(panel: DataFrame, views: DataFrame) -> DataFrame:
    """Per view: records, distinct makers, categories and quarters, and volume (null when empty)."""
    summary = filtered_summary(view_selected_rows(panel, views), by=[VIEW_ID])
    out = views.select(VIEW_ID).join(summary, VIEW_ID, "left")
    return out.select(
        VIEW_ID,
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("records", "makers", "categories", "quarters")],
        "volume",
    )


def view_kpi_summaries(panel: DataFrame, views: DataFrame) -> DataFrame:
    """The headline KPI row of every view; all null for a view selecting nothing."""
    kpis = kpi_summary(view_selected_rows(panel, views), by=[VIEW_ID])
    return views.select(VIEW_ID).join(kpis, VIEW_ID, "left").select(VIEW_ID, *KPI_COLUMNS)

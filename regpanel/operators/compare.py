"""Side-by-side comparisons of chosen makers and years."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regpanel import schema as S
from regpanel.operators.filters import largest_makers
from regpanel.operators.scorecard import maker_metrics

DEFAULT_COMPARED_MAKERS = 3


def compared_rows(df: DataFrame, makers: Sequence[str] | None = None) -> DataFrame:
    """Rows of the compared makers: the listed names, or the 3 largest by default."""
    if makers is None:
        top = largest_makers(df, DEFAULT_COMPARED_MAKERS).select(S.MAKER)
        return df.join(F.broadcast(top), S.MAKER, "left_semi")
    if len(makers) < 2:
        raise ValueError("compare at least two makers")
    return df.where(F.col(S.MAKER).isin(list(makers)))


def compare_makers_trend(df: DataFrame, makers: Sequence[str] | None = None) -> DataFrame:
    """Volume per compared maker and quarter label."""
    rows = compared_rows(df, makers)
    return rows.groupBy(S.MAKER, S.YEAR_QUARTER).agg(F.sum(S.REGISTRATIONS).alias("volume"))


def compare_makers_totals(df: DataFrame, makers: Sequence[str] | None = None) -> DataFrame:
    """Absolute volume of each compared maker."""
    rows = compared_rows(df, makers)
    return rows.groupBy(S.MAKER).agg(F.sum(S.REGISTRATIONS).alias("volume"))


def compare_makers_metrics(df: DataFrame, makers: Sequence[str] | None = None) -> DataFrame:
    """Volume, mean row, categories, quarters and mean growth of each compared maker."""
    rows = compared_rows(df, makers)
    m = maker_metrics()
    return rows.groupBy(S.MAKER).agg(
        *[m[c].alias(c) for c in ("volume", "avg_row", "categories", "quarters", "avg_growth")]
    )


def _chosen_years(df: DataFrame, years: Sequence[int] | None) -> DataFrame:
    """The chosen years with their selection order (``_order``, from 0).

    The default is the two largest years present, in ascending order.
    """
    if years is None:
        last_two = df.select(S.YEAR).distinct().orderBy(F.desc(S.YEAR)).limit(2)
        return with_order(last_two)
    years = [int(y) for y in years]
    if len(years) < 2:
        raise ValueError("compare at least two years")
    if len(set(years)) != len(years):
        raise ValueError("each year can be chosen once")
    spark = df.sparkSession
    chosen = F.array(*[F.struct(F.lit(y).alias(S.YEAR), F.lit(i).alias("_order")) for i, y in enumerate(years)])
    return spark.range(1).select(F.inline(chosen))


def with_order(years: DataFrame) -> DataFrame:
    """Adds ascending selection order to a bounded frame of years."""
    return years.withColumn("_order", F.row_number().over(Window.orderBy(S.YEAR)) - 1)


def _year_rows(df: DataFrame, years: Sequence[int] | None) -> DataFrame:
    chosen = _chosen_years(df, years)
    rows = df.join(F.broadcast(chosen.select(S.YEAR)), S.YEAR, "left_semi")
    stats = rows.groupBy(S.YEAR).agg(
        F.sum(S.REGISTRATIONS).alias("volume"),
        F.avg(S.REGISTRATIONS).alias("avg_row"),
        F.count_distinct(S.MAKER).alias("active_makers"),
    )
    return chosen.join(stats, S.YEAR, "left").select(
        S.YEAR,
        "_order",
        F.coalesce(F.col("volume"), F.lit(0.0)).alias("volume"),
        "avg_row",
        F.coalesce(F.col("active_makers"), F.lit(0)).cast("bigint").alias("active_makers"),
    )


def compare_years(df: DataFrame, years: Sequence[int] | None = None) -> DataFrame:
    """Volume, mean registrations per row and active makers of each chosen year.

    A chosen year without rows has volume 0, no mean and 0 makers.
    """
    return _year_rows(df, years).select(S.YEAR, "volume", "avg_row", "active_makers")


_METRIC_COLUMNS = {"total": "volume", "mean": "avg_row", "makers": "active_makers"}


def year_changes(df: DataFrame, years: Sequence[int] | None = None, metric: str = "total") -> DataFrame:
    """Absolute and percent change between neighbouring chosen years, in selection order.

    ``change_pct`` is 0 when the earlier value is not positive or missing.
    """
    if metric not in _METRIC_COLUMNS:
        raise ValueError(f"metric must be one of {sorted(_METRIC_COLUMNS)}")
    value = F.col(_METRIC_COLUMNS[metric]).cast("double")
    rows = _year_rows(df, years).select(S.YEAR, "_order", value.alias("_value"))
    # One row per chosen year: a bounded frame, numbered in one task.
    w = Window.orderBy("_order")
    paired = rows.select(
        S.YEAR,
        "_value",
        F.lag(S.YEAR).over(w).alias("_prev_year"),
        F.lag("_value").over(w).alias("_prev"),
    ).where(F.col("_prev_year").isNotNull())
    change = F.col("_value") - F.col("_prev")
    pct = F.when(F.col("_prev") > 0, change / F.col("_prev") * F.lit(100.0)).otherwise(F.lit(0.0))
    return paired.select(
        F.concat(F.col("_prev_year").cast("string"), F.lit(" → "), F.col(S.YEAR).cast("string")).alias("period"),
        change.alias("change"),
        pct.alias("change_pct"),
    )

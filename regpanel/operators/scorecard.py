"""Per-maker views: scorecard, growth heatmap and the maker drill-down."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regpanel import schema as S
from regpanel.functions import safe_pct
from regpanel.operators.filters import growth_rows, largest_makers
from regpanel.operators.rankings import top_makers_with_growth

def _g():
    """The growth column."""
    return F.col(S.GROWTH)


def maker_metrics() -> dict[str, Column]:
    """The scorecard's aggregate expressions, by output column.

    "Row" statistics are per panel row (one category in one quarter). Distinct
    categories and quarters per maker are bounded domains, counted from sets so the
    aggregation needs no extra expand.
    """
    return {
        "volume": F.sum(S.REGISTRATIONS),
        "avg_row": F.avg(S.REGISTRATIONS),
        "categories": F.size(F.collect_set(S.VEHICLE_TYPE)).cast("bigint"),
        "quarters": F.size(F.collect_set(S.YEAR_QUARTER)).cast("bigint"),
        "peak_row": F.max(S.REGISTRATIONS),
        "avg_growth": F.avg(_g()),
        "volatility": F.stddev_samp(_g()),
        "positive_pct": F.try_divide(F.count_if(_g() > 0).cast("double"), F.when(F.count(_g()) > 0, F.count(_g())))
        * F.lit(100.0),
    }


def maker_scorecard(df: DataFrame) -> DataFrame:
    """One row per maker: volume, mean and peak row, categories, quarters present, and
    growth mean, sample deviation and positive share (null without growth rows)."""
    metrics = maker_metrics()
    return df.groupBy(S.MAKER).agg(*[expr.alias(name) for name, expr in metrics.items()])


def growth_heatmap(df: DataFrame, n: int = 15) -> DataFrame:
    """Maker-by-year mean growth for the largest makers with growth, empty cells 0.

    Makers come from :func:`top_makers_with_growth` (at most ``n``), years are those
    with any growth row; the grid is built by exploding the bounded year list per maker.
    """
    rows = growth_rows(df)
    makers = top_makers_with_growth(df, n).select(S.MAKER)
    years = rows.select(S.YEAR).distinct().agg(F.array_sort(F.collect_list(S.YEAR))).scalar()
    grid = makers.select(S.MAKER, F.explode(years).alias(S.YEAR))
    cells = rows.join(F.broadcast(makers), S.MAKER, "left_semi").groupBy(S.MAKER, S.YEAR).agg(F.avg(_g()).alias("_avg"))
    return grid.join(cells, [S.MAKER, S.YEAR], "left").select(
        S.MAKER, S.YEAR, F.coalesce(F.col("_avg"), F.lit(0.0)).alias("avg_growth")
    )


def _one_maker(df: DataFrame, maker: str | None) -> tuple[DataFrame, Column]:
    """Rows of ``maker`` (default: the largest maker of ``df``) and the name as a column."""
    if maker is None:
        name = largest_makers(df, 1).select(S.MAKER).scalar()
    else:
        name = F.lit(maker)
    return df.where(F.col(S.MAKER) == name), name


def maker_portfolio(df: DataFrame, maker: str | None = None) -> DataFrame:
    """One maker's volume and share of its own total per category."""
    rows, name = _one_maker(df, maker)
    per_cat = rows.groupBy(S.VEHICLE_TYPE).agg(F.sum(S.REGISTRATIONS).alias("volume"))
    # One row per category of a single maker: a small fixed domain.
    maker_total = F.sum("volume").over(Window.partitionBy())
    return per_cat.select(name.alias(S.MAKER), S.VEHICLE_TYPE, "volume", safe_pct("volume", maker_total).alias("share_pct"))


def maker_trend(df: DataFrame, maker: str | None = None) -> DataFrame:
    """One maker's volume per quarter label over all its categories."""
    rows, name = _one_maker(df, maker)
    per_q = rows.groupBy(S.YEAR_QUARTER).agg(F.sum(S.REGISTRATIONS).alias("volume"))
    return per_q.select(name.alias(S.MAKER), S.YEAR_QUARTER, "volume")

"""Maker drill-down and comparison jobs over the filtered panel F (default selection unless one is given)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regpanel.operators import compare as C
from regpanel.operators import scorecard as SC
from regpanel.operators.filters import Selection
from regpanel.plans.inputs import FILTERED_CTE, filtered

_W = "WITH " + FILTERED_CTE


def maker_scorecard(spark: SparkSession, tables_dir: str, selection: Selection | None = None) -> DataFrame:
    """Per-maker scorecard of F."""
    return SC.maker_scorecard(filtered(spark, tables_dir, selection))


def growth_heatmap(spark: SparkSession, tables_dir: str, selection: Selection | None = None) -> DataFrame:
    """Maker-by-year mean growth of the largest makers with growth, empty cells 0."""
    return SC.growth_heatmap(filtered(spark, tables_dir, selection), n=15)


GROWTH_HEATMAP_SQL = _W + """,
mk AS (SELECT maker FROM (
  SELECT maker, sum(registrations) AS volume, count(qoq_growth_pct) AS g FROM f GROUP BY maker
  ORDER BY volume DESC, maker LIMIT 15) WHERE g > 0),
yr AS (SELECT DISTINCT year FROM f WHERE qoq_growth_pct IS NOT NULL),
cell AS (SELECT maker, year, avg(qoq_growth_pct) AS a FROM f WHERE qoq_growth_pct IS NOT NULL GROUP BY ALL)
SELECT mk.maker, yr.year, coalesce(cell.a, 0.0) AS avg_growth
FROM mk CROSS JOIN yr LEFT JOIN cell ON cell.maker = mk.maker AND cell.year = yr.year
"""

_LEADER = "(SELECT maker FROM f GROUP BY maker ORDER BY sum(registrations) DESC, maker LIMIT 1)"


def maker_portfolio(
    spark: SparkSession, tables_dir: str, selection: Selection | None = None, maker: str | None = None
) -> DataFrame:
    """One maker's volume and share per category; the largest maker's by default."""
    return SC.maker_portfolio(filtered(spark, tables_dir, selection), maker)


MAKER_PORTFOLIO_SQL = _W + f""",
r AS (SELECT vehicle_type, sum(registrations) AS volume FROM f WHERE maker = {_LEADER} GROUP BY ALL)
SELECT {_LEADER} AS maker, vehicle_type, volume, volume / NULLIF(sum(volume) OVER (), 0) * 100 AS share_pct FROM r
"""


def maker_trend(
    spark: SparkSession, tables_dir: str, selection: Selection | None = None, maker: str | None = None
) -> DataFrame:
    """One maker's volume per quarter; the largest maker's by default."""
    return SC.maker_trend(filtered(spark, tables_dir, selection), maker)


MAKER_TREND_SQL = _W + f"""
SELECT maker, year_quarter, sum(registrations) AS volume FROM f WHERE maker = {_LEADER} GROUP BY ALL
"""

_TOP3 = "(SELECT maker FROM f GROUP BY maker ORDER BY sum(registrations) DESC, maker LIMIT 3)"


def compare_makers_trend(
    spark: SparkSession, tables_dir: str, selection: Selection | None = None, makers: list[str] | None = None
) -> DataFrame:
    """Quarterly volume of the given makers (at least two) side by side; by default the three largest."""
    return C.compare_makers_trend(filtered(spark, tables_dir, selection), makers)


COMPARE_MAKERS_TREND_SQL = _W + f"""
SELECT maker, year_quarter, sum(registrations) AS volume FROM f WHERE maker IN {_TOP3} GROUP BY ALL
"""


def compare_makers_totals(
    spark: SparkSession, tables_dir: str, selection: Selection | None = None, makers: list[str] | None = None
) -> DataFrame:
    """Total volume of the given makers (at least two); by default the three largest."""
    return C.compare_makers_totals(filtered(spark, tables_dir, selection), makers)


COMPARE_MAKERS_TOTALS_SQL = _W + f"""
SELECT maker, sum(registrations) AS volume FROM f WHERE maker IN {_TOP3} GROUP BY ALL
"""


def compare_makers_metrics(
    spark: SparkSession, tables_dir: str, selection: Selection | None = None, makers: list[str] | None = None
) -> DataFrame:
    """Side-by-side metrics of the given makers (at least two); by default the three largest."""
    return C.compare_makers_metrics(filtered(spark, tables_dir, selection), makers)


COMPARE_MAKERS_METRICS_SQL = _W + f"""
SELECT maker, sum(registrations) AS volume, avg(registrations) AS avg_row,
       count(DISTINCT vehicle_type) AS categories, count(DISTINCT year_quarter) AS quarters,
       avg(qoq_growth_pct) AS avg_growth
FROM f WHERE maker IN {_TOP3} GROUP BY maker
"""


def compare_years(
    spark: SparkSession, tables_dir: str, selection: Selection | None = None, years: list[int] | None = None
) -> DataFrame:
    """The given years (at least two) side by side; by default the last two."""
    return C.compare_years(filtered(spark, tables_dir, selection), years)


_LAST2 = "(SELECT DISTINCT year FROM f ORDER BY year DESC LIMIT 2)"

COMPARE_YEARS_SQL = _W + f"""
SELECT year, sum(registrations) AS volume, avg(registrations) AS avg_row, count(DISTINCT maker) AS active_makers
FROM f WHERE year IN {_LAST2} GROUP BY year
"""


def year_changes(
    spark: SparkSession,
    tables_dir: str,
    selection: Selection | None = None,
    years: list[int] | None = None,
    metric: str = "total",
) -> DataFrame:
    """Change of a metric (``total``, ``mean`` or ``makers``) between neighbours in ``years``; by default the last two."""
    return C.year_changes(filtered(spark, tables_dir, selection), years, metric)


YEAR_CHANGES_SQL = _W + f""",
y AS (SELECT year, sum(registrations) AS v FROM f WHERE year IN {_LAST2} GROUP BY year),
l AS (SELECT year, v, lag(year) OVER (ORDER BY year) AS py, lag(v) OVER (ORDER BY year) AS pv FROM y)
SELECT CAST(py AS VARCHAR) || ' → ' || CAST(year AS VARCHAR) AS period, v - pv AS change,
       CASE WHEN pv > 0 THEN (v - pv) / pv * 100 ELSE 0.0 END AS change_pct
FROM l WHERE py IS NOT NULL
"""

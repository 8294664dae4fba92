"""Ranking and leader jobs over the filtered panel F (default selection unless one is given)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regpanel.operators import rankings as K
from regpanel.operators.filters import Selection
from regpanel.plans.inputs import FILTERED_CTE, filtered

_W = "WITH " + FILTERED_CTE


def top_makers(spark: SparkSession, tables_dir: str, selection: Selection | None = None) -> DataFrame:
    """The fifteen makers of largest volume, ranked."""
    return K.top_makers(filtered(spark, tables_dir, selection), n=15)


TOP_MAKERS_SQL = _W + """
SELECT CAST(row_number() OVER (ORDER BY volume DESC, maker) AS INTEGER) AS position, maker, volume
FROM (SELECT maker, sum(registrations) AS volume FROM f GROUP BY maker ORDER BY volume DESC, maker LIMIT 15)
"""


def leading_category(spark: SparkSession, tables_dir: str, selection: Selection | None = None) -> DataFrame:
    """The category of largest volume with its volume and share."""
    return K.leading_category(filtered(spark, tables_dir, selection))


LEADING_CATEGORY_SQL = _W + """
SELECT vehicle_type, volume, volume / NULLIF((SELECT sum(registrations) FROM f), 0) * 100 AS share_pct
FROM (SELECT vehicle_type, sum(registrations) AS volume FROM f GROUP BY ALL ORDER BY volume DESC, vehicle_type LIMIT 1)
"""


def leading_maker(spark: SparkSession, tables_dir: str, selection: Selection | None = None) -> DataFrame:
    """The maker of largest volume with its volume and share."""
    return K.leading_maker(filtered(spark, tables_dir, selection))


LEADING_MAKER_SQL = _W + """
SELECT maker, volume, volume / NULLIF((SELECT sum(registrations) FROM f), 0) * 100 AS share_pct
FROM (SELECT maker, sum(registrations) AS volume FROM f GROUP BY ALL ORDER BY volume DESC, maker LIMIT 1)
"""


def fastest_growing_category(spark: SparkSession, tables_dir: str, selection: Selection | None = None) -> DataFrame:
    """The category with the highest mean quarter-over-quarter growth."""
    return K.fastest_growing_category(filtered(spark, tables_dir, selection))


FASTEST_GROWING_CATEGORY_SQL = _W + """
SELECT vehicle_type, avg(qoq_growth_pct) AS avg_growth, count(qoq_growth_pct) AS growth_rows
FROM f WHERE qoq_growth_pct IS NOT NULL GROUP BY vehicle_type
ORDER BY avg_growth DESC, vehicle_type LIMIT 1
"""


def peak_quarter(spark: SparkSession, tables_dir: str, selection: Selection | None = None) -> DataFrame:
    """The quarter with the highest total volume."""
    return K.peak_quarter(filtered(spark, tables_dir, selection))


PEAK_QUARTER_SQL = _W + """
SELECT year_quarter, sum(registrations) AS volume FROM f GROUP BY ALL ORDER BY volume DESC, year_quarter LIMIT 1
"""


def peak_year(spark: SparkSession, tables_dir: str, selection: Selection | None = None) -> DataFrame:
    """The year with the highest total volume."""
    return K.peak_year(filtered(spark, tables_dir, selection))


PEAK_YEAR_SQL = _W + """
SELECT year, sum(registrations) AS volume FROM f GROUP BY ALL ORDER BY volume DESC, year LIMIT 1
"""


def top_growth_rows(spark: SparkSession, tables_dir: str, selection: Selection | None = None) -> DataFrame:
    """The five highest single growth observations."""
    return K.top_growth_rows(filtered(spark, tables_dir, selection), n=5)


TOP_GROWTH_ROWS_SQL = _W + """
SELECT CAST(row_number() OVER (ORDER BY qoq_growth_pct DESC, maker, vehicle_type, year, quarter) AS INTEGER) AS position,
       maker, vehicle_type, year_quarter, qoq_growth_pct
FROM (SELECT * FROM f WHERE qoq_growth_pct IS NOT NULL
      ORDER BY qoq_growth_pct DESC, maker, vehicle_type, year, quarter LIMIT 5)
"""


def consistent_growers(spark: SparkSession, tables_dir: str, selection: Selection | None = None) -> DataFrame:
    """The five makers with the best growth relative to its volatility."""
    return K.consistent_growers(filtered(spark, tables_dir, selection), n=5)


CONSISTENT_GROWERS_SQL = _W + """,
s AS (SELECT maker, avg(qoq_growth_pct) AS avg_growth, stddev_samp(qoq_growth_pct) AS volatility
      FROM f WHERE qoq_growth_pct IS NOT NULL GROUP BY maker),
sc AS (SELECT *, avg_growth / (volatility + 1) AS score FROM s)
SELECT CAST(row_number() OVER (ORDER BY score DESC NULLS LAST, maker) AS INTEGER) AS position,
       maker, avg_growth, volatility, score
FROM (SELECT * FROM sc ORDER BY score DESC NULLS LAST, maker LIMIT 5)
"""


def growth_leaders(spark: SparkSession, tables_dir: str, selection: Selection | None = None) -> DataFrame:
    """The ten makers of highest mean growth among those with two or more growth rows."""
    return K.growth_leaders(filtered(spark, tables_dir, selection), n=10, min_obs=2)


GROWTH_LEADERS_SQL = _W + """
SELECT CAST(row_number() OVER (ORDER BY avg_growth DESC, maker) AS INTEGER) AS position, maker, avg_growth, growth_rows
FROM (SELECT maker, avg(qoq_growth_pct) AS avg_growth, count(qoq_growth_pct) AS growth_rows
      FROM f WHERE qoq_growth_pct IS NOT NULL GROUP BY maker HAVING count(qoq_growth_pct) >= 2
      ORDER BY avg_growth DESC, maker LIMIT 10)
"""


def top_makers_with_growth(spark: SparkSession, tables_dir: str, selection: Selection | None = None) -> DataFrame:
    """The fifteen largest makers that have at least one growth observation."""
    return K.top_makers_with_growth(filtered(spark, tables_dir, selection), n=15)


TOP_MAKERS_WITH_GROWTH_SQL = _W + """
SELECT maker, volume FROM (
  SELECT maker, sum(registrations) AS volume, count(qoq_growth_pct) AS g FROM f GROUP BY maker
  ORDER BY volume DESC, maker LIMIT 15
) WHERE g > 0
"""

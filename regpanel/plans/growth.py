"""Growth jobs over the filtered panel F (default selection unless one is given)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regpanel.operators import growth as G
from regpanel.operators.filters import Selection
from regpanel.plans.inputs import FILTERED_CTE, filtered

_W = "WITH " + FILTERED_CTE


def latest_yoy(spark: SparkSession, tables_dir: str, selection: Selection | None = None) -> DataFrame:
    """Growth of the latest year's volume over the calendar year before it."""
    return G.latest_yoy(filtered(spark, tables_dir, selection))


LATEST_YOY_SQL = _W + """,
yearly AS (SELECT year, sum(registrations) AS v FROM f GROUP BY year),
y AS (SELECT max(year) AS latest_year FROM f)
SELECT y.latest_year, cur.v AS latest_volume, prev.v AS previous_volume,
       CASE WHEN prev.v IS NULL THEN NULL WHEN prev.v <= 0 THEN 0.0
            ELSE (cur.v - prev.v) / prev.v * 100 END AS yoy_growth_pct
FROM y LEFT JOIN yearly cur ON cur.year = y.latest_year
       LEFT JOIN yearly prev ON prev.year = y.latest_year - 1
"""


def avg_qoq_growth(spark: SparkSession, tables_dir: str, selection: Selection | None = None) -> DataFrame:
    """Mean quarter-over-quarter growth over all growth rows and its direction."""
    return G.avg_qoq_growth(filtered(spark, tables_dir, selection))


AVG_QOQ_GROWTH_SQL = _W + """
SELECT avg(qoq_growth_pct) AS avg_qoq_growth_pct, count(qoq_growth_pct) AS growth_rows,
       CASE WHEN avg(qoq_growth_pct) > 0 THEN 'up' WHEN avg(qoq_growth_pct) < 0 THEN 'down'
            WHEN avg(qoq_growth_pct) = 0 THEN 'flat' END AS direction
FROM f
"""


def growth_momentum(spark: SparkSession, tables_dir: str, selection: Selection | None = None) -> DataFrame:
    """Share of positive growth observations with a momentum band."""
    return G.growth_momentum(filtered(spark, tables_dir, selection))


GROWTH_MOMENTUM_SQL = _W + """,
m AS (
  SELECT CASE WHEN count(qoq_growth_pct) > 0
              THEN CAST(count(*) FILTER (WHERE qoq_growth_pct > 0) AS DOUBLE) / count(qoq_growth_pct) * 100 END AS positive_pct
  FROM f
)
SELECT positive_pct,
       CASE WHEN positive_pct IS NULL THEN NULL WHEN positive_pct > 70 THEN 'Strong'
            WHEN positive_pct > 40 THEN 'Moderate' ELSE 'Weak' END AS band
FROM m
"""


def category_volatility(spark: SparkSession, tables_dir: str, selection: Selection | None = None) -> DataFrame:
    """Growth volatility per category with a stability colour, most stable first."""
    return G.category_volatility(filtered(spark, tables_dir, selection))


CATEGORY_VOLATILITY_SQL = _W + """,
s AS (SELECT vehicle_type, stddev_samp(qoq_growth_pct) AS volatility
      FROM f WHERE qoq_growth_pct IS NOT NULL GROUP BY vehicle_type)
SELECT vehicle_type, volatility,
       CASE WHEN volatility < 10 THEN 'green' WHEN volatility < 25 THEN 'yellow' ELSE 'red' END AS band,
       CAST(row_number() OVER (ORDER BY volatility ASC NULLS LAST, vehicle_type) AS INTEGER) AS position
FROM s
"""


def category_growth_vs_volatility(spark: SparkSession, tables_dir: str, selection: Selection | None = None) -> DataFrame:
    """Mean and volatility of growth per category, rounded to two decimals."""
    return G.category_growth_vs_volatility(filtered(spark, tables_dir, selection))


CATEGORY_GROWTH_VS_VOLATILITY_SQL = _W + """
SELECT vehicle_type,
       round_even(avg(qoq_growth_pct) * 100, 0) / 100 AS avg_growth,
       round_even(stddev_samp(qoq_growth_pct) * 100, 0) / 100 AS volatility
FROM f WHERE qoq_growth_pct IS NOT NULL GROUP BY vehicle_type
"""


def yoy_growth_by_category(spark: SparkSession, tables_dir: str, selection: Selection | None = None) -> DataFrame:
    """Yearly volume per category with growth over the category's previous year present."""
    return G.yoy_growth_by_category(filtered(spark, tables_dir, selection))


YOY_GROWTH_BY_CATEGORY_SQL = _W + """,
t AS (SELECT vehicle_type, year, sum(registrations) AS volume FROM f GROUP BY ALL),
l AS (SELECT *, lag(volume) OVER (PARTITION BY vehicle_type ORDER BY year) AS previous_volume FROM t)
SELECT vehicle_type, year, volume, previous_volume,
       (volume / NULLIF(previous_volume, 0) - 1) * 100 AS yoy_growth_pct
FROM l
"""


def grouped_qoq_growth(spark: SparkSession, tables_dir: str, selection: Selection | None = None) -> DataFrame:
    """Quarterly volume per category with growth over its previous quarter present."""
    return G.grouped_qoq_growth(filtered(spark, tables_dir, selection))


GROUPED_QOQ_GROWTH_SQL = _W + """,
t AS (SELECT vehicle_type, year_quarter, sum(registrations) AS volume FROM f GROUP BY ALL),
l AS (SELECT *, lag(volume) OVER (PARTITION BY vehicle_type ORDER BY year_quarter) AS previous_volume FROM t)
SELECT vehicle_type, year_quarter, volume, previous_volume,
       (volume / NULLIF(previous_volume, 0) - 1) * 100 AS qoq_growth_pct
FROM l
"""


def growth_series_qoq(spark: SparkSession, tables_dir: str, selection: Selection | None = None) -> DataFrame:
    """Every quarter-over-quarter growth observation, for the growth chart."""
    return G.growth_series_qoq(filtered(spark, tables_dir, selection))


GROWTH_SERIES_QOQ_SQL = _W + """
SELECT maker, vehicle_type, year_quarter, qoq_growth_pct FROM f WHERE qoq_growth_pct IS NOT NULL
"""


def growth_series_yoy(spark: SparkSession, tables_dir: str, selection: Selection | None = None) -> DataFrame:
    """Category year-over-year growth where defined, for the growth chart."""
    return G.growth_series_yoy(filtered(spark, tables_dir, selection))


GROWTH_SERIES_YOY_SQL = _W + """,
t AS (SELECT vehicle_type, year, sum(registrations) AS volume FROM f GROUP BY ALL),
l AS (SELECT *, lag(volume) OVER (PARTITION BY vehicle_type ORDER BY year) AS previous_volume FROM t),
g AS (SELECT vehicle_type, year, (volume / NULLIF(previous_volume, 0) - 1) * 100 AS yoy_growth_pct FROM l)
SELECT * FROM g WHERE yoy_growth_pct IS NOT NULL
"""


def growth_histogram(spark: SparkSession, tables_dir: str, selection: Selection | None = None) -> DataFrame:
    """Growth distribution per category on thirty shared equal-width bins."""
    return G.growth_histogram(filtered(spark, tables_dir, selection), bins=30)


GROWTH_HISTOGRAM_SQL = _W + """,
r AS (SELECT vehicle_type, qoq_growth_pct AS g FROM f WHERE qoq_growth_pct IS NOT NULL),
b AS (SELECT min(g) AS lo, max(g) AS hi, (max(g) - min(g)) / 30.0 AS w FROM r),
x AS (
  SELECT r.vehicle_type,
         CASE WHEN b.hi = b.lo THEN 1 ELSE least(CAST(floor((r.g - b.lo) / b.w) AS INTEGER) + 1, 30) END AS bin,
         b.lo, b.hi, b.w
  FROM r, b
)
SELECT vehicle_type, bin,
       CASE WHEN hi = lo THEN lo ELSE lo + (bin - 1) * w END AS bin_start,
       CASE WHEN hi = lo THEN lo ELSE lo + bin * w END AS bin_end,
       count(*) AS rows
FROM x GROUP BY vehicle_type, bin, lo, hi, w
"""

"""Market-structure jobs over the filtered panel F (default selection unless one is given)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regpanel.operators import market as M
from regpanel.operators import profile as P
from regpanel.operators import reports as R
from regpanel.operators.filters import Selection
from regpanel.plans.inputs import FILTERED_CTE, PANEL_CTE, filtered, panel

_W = "WITH " + FILTERED_CTE


def category_trend_quarterly(spark: SparkSession, tables_dir: str, selection: Selection | None = None) -> DataFrame:
    """Volume per quarter label and category."""
    return M.category_trend_quarterly(filtered(spark, tables_dir, selection))


CATEGORY_TREND_QUARTERLY_SQL = _W + """
SELECT year_quarter, vehicle_type, sum(registrations) AS volume FROM f GROUP BY ALL
"""


def category_trend_yearly(spark: SparkSession, tables_dir: str, selection: Selection | None = None) -> DataFrame:
    """Volume per year and category."""
    return M.category_trend_yearly(filtered(spark, tables_dir, selection))


CATEGORY_TREND_YEARLY_SQL = _W + """
SELECT year, vehicle_type, sum(registrations) AS volume FROM f GROUP BY ALL
"""


def category_share(spark: SparkSession, tables_dir: str, selection: Selection | None = None) -> DataFrame:
    """Volume and share (one decimal) per category, largest first."""
    return M.category_share(filtered(spark, tables_dir, selection))


CATEGORY_SHARE_SQL = _W + """,
c AS (SELECT vehicle_type, sum(registrations) AS volume FROM f GROUP BY ALL),
t AS (SELECT sum(registrations) AS total FROM f)
SELECT vehicle_type, volume,
       round_even(volume / NULLIF(t.total, 0) * 100 * 10, 0) / 10 AS share_pct,
       CAST(row_number() OVER (ORDER BY volume DESC, vehicle_type) AS INTEGER) AS position
FROM c, t
"""


def maker_share(spark: SparkSession, tables_dir: str, selection: Selection | None = None) -> DataFrame:
    """Volume of each maker and its percentage of the total."""
    return M.maker_share(filtered(spark, tables_dir, selection))


MAKER_SHARE_SQL = _W + """,
m AS (SELECT maker, sum(registrations) AS volume FROM f GROUP BY ALL),
t AS (SELECT sum(registrations) AS total FROM f)
SELECT maker, volume, volume / NULLIF(t.total, 0) * 100 AS share_pct FROM m, t
"""


def market_hierarchy(spark: SparkSession, tables_dir: str, selection: Selection | None = None) -> DataFrame:
    """Category totals with market share, and maker totals with share of their category."""
    return M.market_hierarchy(filtered(spark, tables_dir, selection))


MARKET_HIERARCHY_SQL = _W + """,
c AS (SELECT vehicle_type, sum(registrations) AS volume FROM f GROUP BY ALL),
m AS (SELECT vehicle_type, maker, sum(registrations) AS volume FROM f GROUP BY ALL),
t AS (SELECT sum(registrations) AS total FROM f)
SELECT 'category' AS level, vehicle_type, CAST(NULL AS VARCHAR) AS maker, volume,
       volume / NULLIF(t.total, 0) * 100 AS pct_of_parent
FROM c, t
UNION ALL
SELECT 'maker', m.vehicle_type, m.maker, m.volume, m.volume / NULLIF(c.volume, 0) * 100
FROM m JOIN c USING (vehicle_type)
"""


def top_n_concentration(spark: SparkSession, tables_dir: str, selection: Selection | None = None) -> DataFrame:
    """Share held by the five largest makers with a concentration band."""
    return M.top_n_concentration(filtered(spark, tables_dir, selection), n=5)


_TOP5_CTE = """,
mv AS (SELECT maker, sum(registrations) AS volume FROM f GROUP BY ALL),
top5 AS (SELECT sum(volume) AS top_volume FROM (SELECT volume FROM mv ORDER BY volume DESC, maker LIMIT 5)),
tot AS (SELECT sum(registrations) AS total FROM f),
conc AS (
  SELECT CASE WHEN tot.total > 0 THEN top5.top_volume / tot.total * 100 END AS top_share_pct FROM top5, tot
)"""

TOP_N_CONCENTRATION_SQL = _W + _TOP5_CTE + """
SELECT top_share_pct,
       CASE WHEN top_share_pct IS NULL THEN NULL WHEN top_share_pct > 80 THEN 'Highly Concentrated'
            WHEN top_share_pct > 60 THEN 'Moderately Concentrated' ELSE 'Fragmented' END AS band
FROM conc
"""


def hhi(spark: SparkSession, tables_dir: str, selection: Selection | None = None) -> DataFrame:
    """Herfindahl-Hirschman index of maker shares with its band."""
    return M.hhi(filtered(spark, tables_dir, selection))


_HHI_CTE = """,
hv AS (SELECT maker, sum(registrations) AS volume FROM f GROUP BY ALL),
ht AS (SELECT sum(registrations) AS total FROM f),
h AS (
  SELECT CASE WHEN ht.total <> 0 THEN 10000 * sum((hv.volume / ht.total) * (hv.volume / ht.total)) END AS hhi
  FROM hv, ht GROUP BY ht.total
),
h1 AS (SELECT (SELECT hhi FROM h) AS hhi)"""

HHI_SQL = _W + _HHI_CTE + """
SELECT hhi,
       CASE WHEN hhi IS NULL THEN NULL WHEN hhi > 2500 THEN 'Highly Concentrated'
            WHEN hhi > 1500 THEN 'Moderately Concentrated' ELSE 'Competitive' END AS band
FROM h1
"""


def avg_segment_size(spark: SparkSession, tables_dir: str, selection: Selection | None = None) -> DataFrame:
    """Mean over maker-category series of each series' mean registrations."""
    return M.avg_segment_size(filtered(spark, tables_dir, selection))


_SEG_CTE = """,
seg AS (SELECT avg(m) AS avg_segment_size FROM (SELECT avg(registrations) AS m FROM f GROUP BY maker, vehicle_type))"""

AVG_SEGMENT_SIZE_SQL = _W + _SEG_CTE + " SELECT avg_segment_size FROM seg"


def new_entrants(spark: SparkSession, tables_dir: str, selection: Selection | None = None) -> DataFrame:
    """Makers present in the two most recent years and in no earlier year."""
    return M.new_entrants(filtered(spark, tables_dir, selection))


_ENTRANTS_CTE = """,
yrs AS (SELECT DISTINCT year FROM f),
cut AS (SELECT min(year) AS cutoff FROM (SELECT year FROM yrs ORDER BY year DESC LIMIT 2)),
ent AS (
  SELECT CASE WHEN (SELECT count(*) FROM yrs) >= 2
              THEN (SELECT count(*) FROM (SELECT maker FROM f GROUP BY maker HAVING min(year) >= (SELECT cutoff FROM cut)))
         END AS entrants
)"""

NEW_ENTRANTS_SQL = _W + _ENTRANTS_CTE + " SELECT CAST(entrants AS BIGINT) AS entrants FROM ent"


def latest_year_total(spark: SparkSession, tables_dir: str, selection: Selection | None = None) -> DataFrame:
    """The latest year present and its total volume."""
    return M.latest_year_total(filtered(spark, tables_dir, selection))


LATEST_YEAR_TOTAL_SQL = _W + """
SELECT year AS latest_year, sum(registrations) AS volume
FROM f WHERE year = (SELECT max(year) FROM f) GROUP BY year
"""


def market_structure_report(spark: SparkSession, tables_dir: str, selection: Selection | None = None) -> DataFrame:
    """One row combining HHI, top-five share, entrants, segment size and momentum."""
    return R.market_structure_report(filtered(spark, tables_dir, selection))


MARKET_STRUCTURE_REPORT_SQL = (
    _W
    + _TOP5_CTE
    + _HHI_CTE
    + _SEG_CTE
    + _ENTRANTS_CTE
    + """,
mom AS (
  SELECT CASE WHEN count(qoq_growth_pct) > 0
              THEN CAST(count(*) FILTER (WHERE qoq_growth_pct > 0) AS DOUBLE) / count(qoq_growth_pct) * 100 END AS momentum_pct
  FROM f
)
SELECT h1.hhi,
       CASE WHEN h1.hhi IS NULL THEN NULL WHEN h1.hhi > 2500 THEN 'Highly Concentrated'
            WHEN h1.hhi > 1500 THEN 'Moderately Concentrated' ELSE 'Competitive' END AS hhi_band,
       conc.top_share_pct AS top5_share_pct,
       CASE WHEN conc.top_share_pct IS NULL THEN NULL WHEN conc.top_share_pct > 80 THEN 'Highly Concentrated'
            WHEN conc.top_share_pct > 60 THEN 'Moderately Concentrated' ELSE 'Fragmented' END AS top5_band,
       CAST(ent.entrants AS BIGINT) AS entrants,
       seg.avg_segment_size,
       mom.momentum_pct,
       CASE WHEN mom.momentum_pct IS NULL THEN NULL WHEN mom.momentum_pct > 70 THEN 'Strong'
            WHEN mom.momentum_pct > 40 THEN 'Moderate' ELSE 'Weak' END AS momentum_band
FROM h1, conc, ent, seg, mom
"""
)


def dataset_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of the whole panel before any filter."""
    return P.dataset_profile(panel(spark, tables_dir))


DATASET_PROFILE_SQL = "WITH " + PANEL_CTE + """
SELECT count(*) AS rows, min(year) AS first_year, max(year) AS last_year,
       count(DISTINCT maker) AS makers, count(DISTINCT vehicle_type) AS categories,
       count(DISTINCT year_quarter) AS quarters,
       array_to_string(list_sort(list_distinct(list(vehicle_type))), ', ') AS category_list
FROM p
"""


def filtered_summary(spark: SparkSession, tables_dir: str, selection: Selection | None = None) -> DataFrame:
    """Headline counts and volume of F."""
    return P.filtered_summary(filtered(spark, tables_dir, selection))


FILTERED_SUMMARY_SQL = _W + """
SELECT count(*) AS records, count(DISTINCT maker) AS makers, count(DISTINCT vehicle_type) AS categories,
       count(DISTINCT year_quarter) AS quarters, sum(registrations) AS volume
FROM f
"""


def dimension_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sorted selectable values of category, year and maker."""
    return P.dimension_values(panel(spark, tables_dir))


DIMENSION_VALUES_SQL = "WITH " + PANEL_CTE + """
SELECT 'vehicle_type' AS dimension, vehicle_type AS value,
       CAST(row_number() OVER (ORDER BY vehicle_type) AS INTEGER) AS position
FROM (SELECT DISTINCT vehicle_type FROM p)
UNION ALL
SELECT 'year', CAST(year AS VARCHAR), CAST(row_number() OVER (ORDER BY year) AS INTEGER)
FROM (SELECT DISTINCT year FROM p)
UNION ALL
SELECT 'maker', maker, CAST(row_number() OVER (ORDER BY maker) AS INTEGER)
FROM (SELECT DISTINCT maker FROM p)
"""

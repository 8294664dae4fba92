"""Further analyses of the registration data: seasonality, regions, monthly growth, shifts, outliers and what drives growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regpanel.operators import arrivals, levels
from regpanel.operators.filters import Selection
from regpanel.operators.monthly import monthly_growth_profile as monthly_profile
from regpanel.operators.regions import region_category_volume as regions
from regpanel.operators.seasonality import category_seasonality as seasonality
from regpanel.operators.shifts import growth_outliers as outliers
from regpanel.operators.shifts import market_share_shift as share_shift
from regpanel.plans.inputs import FILTERED_CTE, MONTHLY, PANEL_CTE, WIDE, filtered, lines, panel, sql_number, sql_trim
from regpanel.sources.tables import read_table


def category_seasonality(spark: SparkSession, tables_dir: str, selection: Selection | None = None) -> DataFrame:
    """Mean quarter share of each category's yearly volume over complete years of F."""
    return seasonality(filtered(spark, tables_dir, selection))


CATEGORY_SEASONALITY_SQL = "WITH " + FILTERED_CTE + """,
qv AS (SELECT year, quarter, sum(registrations) AS v FROM f GROUP BY ALL),
cy AS (SELECT year FROM qv GROUP BY year HAVING count(*) FILTER (WHERE v > 0) = 4),
k AS (SELECT * FROM f WHERE year IN (SELECT year FROM cy)),
pq AS (SELECT vehicle_type, year, quarter, sum(registrations) AS q FROM k GROUP BY ALL),
py AS (SELECT vehicle_type, year, sum(registrations) AS y FROM k GROUP BY ALL),
sh AS (SELECT pq.vehicle_type, pq.quarter, pq.q / py.y * 100 AS share
       FROM pq JOIN py USING (vehicle_type, year) WHERE py.y > 0)
SELECT vehicle_type, quarter, avg(share) AS avg_share_pct, avg(share) * 4.0 / 100.0 AS seasonal_index,
       count(*) AS years
FROM sh GROUP BY vehicle_type, quarter
"""


def region_category_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed volume and line count per region and category of the wide export."""
    return regions(read_table(spark, tables_dir, WIDE))


REGION_CATEGORY_VOLUME_SQL = "WITH " + PANEL_CTE.replace(
    f"SELECT {sql_trim('maker')} AS maker", f"SELECT {sql_trim('state')} AS region, {sql_trim('maker')} AS maker", 1
) + """
SELECT CASE WHEN region <> '' THEN region END AS region, vehicle_type,
       sum(jan + feb + mar + apr + may + jun + jul + aug + sep + oct + nov + dec) AS volume, count(*) AS lines
FROM wide_kept GROUP BY ALL
"""


def monthly_growth_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month growth statistics per category of the monthly metrics, most stable first."""
    return monthly_profile(read_table(spark, tables_dir, MONTHLY))


MONTHLY_GROWTH_PROFILE_SQL = f"""
WITH g AS (SELECT {sql_trim('vehicle_type')} AS vehicle_type, mom_growth_pct AS x FROM {MONTHLY}
           WHERE isfinite(mom_growth_pct) AND {sql_trim('vehicle_type')} <> ''),
s AS (SELECT vehicle_type, count(*) AS growth_rows, avg(x) AS avg_growth, stddev_samp(x) AS volatility,
             100.0 * count(*) FILTER (WHERE x > 0) / count(*) AS positive_pct FROM g GROUP BY vehicle_type)
SELECT CAST(row_number() OVER (ORDER BY volatility NULLS LAST, vehicle_type) AS INTEGER) AS position, *,
       CASE WHEN volatility < 10 THEN 'green' WHEN volatility < 25 THEN 'yellow' ELSE 'red' END AS band
FROM s
"""


def market_share_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every maker's share and rank per category and year, and the change from the year before."""
    return share_shift(panel(spark, tables_dir).where("registrations >= 0"))


MARKET_SHARE_SHIFT_SQL = "WITH " + PANEL_CTE + """,
v AS (SELECT vehicle_type, year, maker, sum(registrations) AS v FROM p WHERE registrations >= 0 GROUP BY ALL),
t AS (SELECT vehicle_type, year, sum(v) AS t FROM v GROUP BY ALL),
k AS (SELECT vehicle_type, year, maker FROM v UNION SELECT vehicle_type, year + 1, maker FROM v),
s AS (
  SELECT k.*, coalesce(a.v, 0) AS volume, coalesce(a.v, 0) / nullif(t.t, 0) * 100 AS share_pct,
         coalesce(b.v, 0) / nullif(u.t, 0) * 100 AS previous_share_pct, a.v IS NOT NULL AS present
  FROM k JOIN t USING (vehicle_type, year)
       LEFT JOIN t u ON u.vehicle_type = k.vehicle_type AND u.year = k.year - 1
       LEFT JOIN v a ON a.vehicle_type = k.vehicle_type AND a.year = k.year AND a.maker = k.maker
       LEFT JOIN v b ON b.vehicle_type = k.vehicle_type AND b.year = k.year - 1 AND b.maker = k.maker
)
SELECT vehicle_type, year, maker, volume, share_pct, previous_share_pct,
       share_pct - previous_share_pct AS share_change,
       CASE WHEN present THEN CAST(row_number() OVER (
         PARTITION BY vehicle_type, year, present ORDER BY volume DESC, maker) AS INTEGER) END AS position
FROM s
"""


def growth_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every quarterly growth value, marked where it is out of line with its maker and category."""
    return outliers(panel(spark, tables_dir))


GROWTH_OUTLIERS_SQL = "WITH " + PANEL_CTE + """,
g AS (SELECT maker, vehicle_type, year, quarter, registrations, qoq_growth_pct,
             median(qoq_growth_pct) OVER s AS usual, 1.4826 * mad(qoq_growth_pct) OVER s AS spread, count(*) OVER s AS n
      FROM p WHERE qoq_growth_pct IS NOT NULL WINDOW s AS (PARTITION BY maker, vehicle_type)),
z AS (SELECT *, CASE WHEN n >= 8 AND spread > 0 THEN (qoq_growth_pct - usual) / spread END AS score FROM g)
SELECT * EXCLUDE (n), coalesce(abs(score) > 3.5, false) AS outlier FROM z
"""


def growth_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each quarter's change over the year before, split by maker, category and region."""
    return arrivals.growth_drivers(lines(spark, tables_dir))


_BARE = "translate({}, ', ''\"', '')"
GROWTH_DRIVERS_SQL = "WITH " + PANEL_CTE.replace(
    f"SELECT {sql_trim('maker')} AS maker",
    f"SELECT CASE WHEN {sql_trim('state')} <> '' THEN {sql_trim('state')} END AS state, "
    + ", ".join(
        "greatest(" + ", ".join(sql_number(_BARE.format(m)) for m in months) + f") >= 0 AS r{q}"
        for q, months in enumerate((("jan", "feb", "mar"), ("apr", "may", "jun"), ("jul", "aug", "sep"), ("oct", "nov", "dec")), 1)
    )
    + f", {sql_trim('maker')} AS maker",
    1,
) + """,
cells AS (
  SELECT maker, vehicle_type, state, year, u.quarter, u.v, u.r
  FROM (SELECT *, unnest([{'quarter': 1, 'v': jan + feb + mar, 'r': r1}, {'quarter': 2, 'v': apr + may + jun, 'r': r2},
                          {'quarter': 3, 'v': jul + aug + sep, 'r': r3}, {'quarter': 4, 'v': oct + nov + dec, 'r': r4}]) AS u
        FROM wide_kept)
),
named AS (
  SELECT 'total' AS dimension, CAST(NULL AS VARCHAR) AS name, year, quarter, v FROM cells
  UNION ALL SELECT 'maker', maker, year, quarter, v FROM cells
  UNION ALL SELECT 'vehicle_type', vehicle_type, year, quarter, v FROM cells
  UNION ALL SELECT 'state', state, year, quarter, v FROM cells
),
reported AS (SELECT DISTINCT year, quarter FROM cells WHERE r),
compared AS (SELECT a.* FROM reported a JOIN reported b ON b.year = a.year - 1 AND b.quarter = a.quarter),
sums AS (
  SELECT c.year, c.quarter, dimension, name, coalesce(sum(v) FILTER (n.year = c.year), 0) AS volume,
         coalesce(sum(v) FILTER (n.year < c.year), 0) AS previous_volume
  FROM compared c JOIN named n ON n.quarter = c.quarter AND n.year IN (c.year, c.year - 1) GROUP BY ALL
)
SELECT s.*, s.volume - s.previous_volume AS change,
       CASE WHEN t.previous_volume > 0 THEN (s.volume - s.previous_volume) / t.previous_volume * 100 END AS contribution_pct
FROM sums s JOIN sums t ON t.dimension = 'total' AND t.year = s.year AND t.quarter = s.quarter
"""


def growth_change_points(
    spark: SparkSession, tables_dir: str, min_quarters: int = 4, penalty: float = 1.0
) -> DataFrame:
    """The quarters in which a maker's registrations in a category moved to a lasting new level."""
    reported = arrivals.reported_quarters(lines(spark, tables_dir))
    return levels.growth_change_points(panel(spark, tables_dir), reported, min_quarters, penalty)

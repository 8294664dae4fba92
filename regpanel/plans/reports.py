"""Headline and report jobs over the filtered panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regpanel.operators import reports as R
from regpanel.operators.filters import Selection
from regpanel.operators.filters import apply_selection
from regpanel.plans.inputs import FILTERED_CTE, QUARTERLY, WIDE, filtered
from regpanel.plans.panel import CLEAN_QUARTERLY_PANEL_SQL
from regpanel.sources.panel_store import stored_loaded_panel
from regpanel.sources.tables import table_path

_W = "WITH " + FILTERED_CTE


def kpi_select_sql(src: str, by: list[str], keys_from: str | None = None) -> str:
    """DuckDB CTEs and final SELECT of the headline KPI row over relation ``src``, per ``by``."""
    bys = "".join(f"{k}, " for k in by)
    group = f"GROUP BY {', '.join(by)}" if by else ""
    part = f"PARTITION BY {', '.join(by)}" if by else ""

    def on(a: str, b: str) -> str:
        return " AND ".join(f"{a}.{k} = {b}.{k}" for k in by) or "TRUE"

    keys = keys_from or "(SELECT 1 AS _one)"
    leader = """
  SELECT {bys}{key}, v FROM (
    SELECT {bys}{key}, sum(registrations) AS v,
           row_number() OVER ({part} ORDER BY sum(registrations) DESC, {key}) AS rn
    FROM {src} GROUP BY {bys}{key}
  ) WHERE rn = 1"""
    return f"""
kb AS (
  SELECT {bys}CAST(trunc(sum(registrations)) AS BIGINT) AS total_registrations, avg(qoq_growth_pct) AS avg_g,
         count(DISTINCT year_quarter) AS qc, max(year) AS ly
  FROM {src} {group}
),
ky AS (SELECT {bys}year, sum(registrations) AS v FROM {src} GROUP BY {bys}year),
kc AS ({leader.format(bys=bys, key='vehicle_type', part=part, src=src)}),
km AS ({leader.format(bys=bys, key='maker', part=part, src=src)})
SELECT {''.join(f'k.{c}, ' for c in by)}kb.total_registrations, kb.ly AS latest_year,
       CASE WHEN prev.v IS NULL THEN NULL WHEN prev.v <= 0 THEN 0.0 ELSE (cur.v - prev.v) / prev.v * 100 END AS yoy_growth_pct,
       kc.vehicle_type AS leading_category,
       CASE WHEN kb.total_registrations <> 0 THEN CAST(trunc(kc.v) AS BIGINT) / kb.total_registrations * 100 END
         AS leading_category_share_pct,
       km.maker AS leading_maker,
       CASE WHEN kb.total_registrations <> 0 THEN CAST(trunc(km.v) AS BIGINT) / kb.total_registrations * 100 END
         AS leading_maker_share_pct,
       kb.avg_g AS avg_qoq_growth_pct,
       CASE WHEN kb.avg_g > 0 THEN 'up' WHEN kb.avg_g < 0 THEN 'down' WHEN kb.avg_g = 0 THEN 'flat' END AS growth_direction,
       kb.qc AS quarter_count
FROM {keys} k
LEFT JOIN kb ON {on('kb', 'k')}
LEFT JOIN ky cur ON {on('cur', 'k')} AND cur.year = kb.ly
LEFT JOIN ky prev ON {on('prev', 'k')} AND prev.year = kb.ly - 1
LEFT JOIN kc ON {on('kc', 'k')}
LEFT JOIN km ON {on('km', 'k')}
"""


def kpi_summary(spark: SparkSession, tables_dir: str, selection: Selection | None = None) -> DataFrame:
    """The dashboard's headline row over F."""
    return R.kpi_summary(filtered(spark, tables_dir, selection))


KPI_SUMMARY_SQL = _W + "," + kpi_select_sql("f", [])


def loaded_panel_kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The headline row over the loaded panel (precomputed when readable) under the default selection."""
    loaded = stored_loaded_panel(spark, table_path(tables_dir, QUARTERLY), table_path(tables_dir, WIDE))
    return R.kpi_summary(apply_selection(loaded, None))


LOADED_PANEL_KPI_SUMMARY_SQL = (
    "WITH l AS ("
    + CLEAN_QUARTERLY_PANEL_SQL.strip()
    + """),
ltop AS (SELECT maker FROM l GROUP BY maker ORDER BY sum(registrations) DESC, maker LIMIT 15),
lf AS (SELECT * FROM l WHERE maker IN (SELECT maker FROM ltop) AND registrations >= 0),"""
    + kpi_select_sql("lf", [])
)


def market_insights(spark: SparkSession, tables_dir: str, selection: Selection | None = None) -> DataFrame:
    """Up to five templated market facts over F."""
    return R.market_insights(filtered(spark, tables_dir, selection))


MARKET_INSIGHTS_SQL = _W + """,
fg AS (SELECT vehicle_type, avg(qoq_growth_pct) AS a FROM f WHERE qoq_growth_pct IS NOT NULL
       GROUP BY ALL ORDER BY a DESC, vehicle_type LIMIT 1),
lc AS (SELECT vehicle_type, sum(registrations) AS v FROM f GROUP BY ALL ORDER BY v DESC, vehicle_type LIMIT 1),
lm AS (SELECT maker, sum(registrations) AS v FROM f GROUP BY ALL ORDER BY v DESC, maker LIMIT 1),
cv AS (SELECT min(year) AS a, max(year) AS b, count(DISTINCT maker) AS n FROM f),
ly AS (SELECT year, sum(registrations) AS v FROM f WHERE year = (SELECT max(year) FROM f) GROUP BY year),
facts AS (
  SELECT 1 AS o, 'fastest_growing_category' AS kind, vehicle_type AS subject, a AS value FROM fg
  UNION ALL SELECT 2, 'leading_category', vehicle_type, v / NULLIF((SELECT sum(registrations) FROM f), 0) * 100 FROM lc
  UNION ALL SELECT 3, 'leading_maker', maker, v FROM lm
  UNION ALL SELECT 4, 'coverage', CAST(a AS VARCHAR) || ' to ' || CAST(b AS VARCHAR), n FROM cv WHERE a IS NOT NULL
  UNION ALL SELECT 5, 'latest_year', CAST(year AS VARCHAR), v FROM ly
)
SELECT CAST(row_number() OVER (ORDER BY o) AS INTEGER) AS position, kind, subject, CAST(value AS DOUBLE) AS value
FROM facts
"""


def category_dashboard(spark: SparkSession, tables_dir: str, selection: Selection | None = None) -> DataFrame:
    """One row per category: volume, share, latest-year growth, mean growth, volatility, colour."""
    return R.category_dashboard(filtered(spark, tables_dir, selection))


CATEGORY_DASHBOARD_SQL = _W + """,
c AS (SELECT vehicle_type, sum(registrations) AS volume FROM f GROUP BY ALL),
t AS (SELECT sum(registrations) AS total, max(year) AS ly FROM f),
yt AS (SELECT vehicle_type, year, sum(registrations) AS v FROM f GROUP BY ALL),
yl AS (SELECT *, lag(v) OVER (PARTITION BY vehicle_type ORDER BY year) AS pv FROM yt),
s AS (SELECT vehicle_type, avg(qoq_growth_pct) AS avg_growth, stddev_samp(qoq_growth_pct) AS volatility,
             count(qoq_growth_pct) AS n
      FROM f WHERE qoq_growth_pct IS NOT NULL GROUP BY vehicle_type)
SELECT c.vehicle_type, c.volume, c.volume / NULLIF(t.total, 0) * 100 AS share_pct,
       (yl.v / NULLIF(yl.pv, 0) - 1) * 100 AS latest_yoy_pct,
       s.avg_growth, s.volatility,
       CASE WHEN s.n > 0 THEN CASE WHEN s.volatility < 10 THEN 'green' WHEN s.volatility < 25 THEN 'yellow' ELSE 'red' END END
         AS band
FROM c CROSS JOIN t
LEFT JOIN yl ON yl.vehicle_type = c.vehicle_type AND yl.year = t.ly
LEFT JOIN s ON s.vehicle_type = c.vehicle_type
"""

"""Jobs over the saved dashboard views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regpanel.operators import views as V
from regpanel.plans.inputs import PANEL_CTE, VIEWS, panel
from regpanel.plans.reports import kpi_select_sql
from regpanel.sources.tables import read_table


def view_filtered_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each saved view applied to the panel: records, makers, categories, quarters, volume."""
    return V.view_filtered_summaries(panel(spark, tables_dir), read_table(spark, tables_dir, VIEWS))


_SELECTED_CTE = PANEL_CTE + f""",
top15 AS (SELECT maker FROM p GROUP BY maker ORDER BY sum(registrations) DESC, maker LIMIT 15),
top10 AS (SELECT maker FROM p GROUP BY maker ORDER BY sum(registrations) DESC, maker LIMIT 10),
sel AS (
  SELECT v.view_id, p.*
  FROM {VIEWS} v JOIN p ON
        (v.vehicle_types IS NULL OR list_contains(v.vehicle_types, p.vehicle_type))
    AND (v.year_from IS NULL OR p.year >= v.year_from) AND (v.year_to IS NULL OR p.year <= v.year_to)
    AND (v.maker_mode = 'all'
         OR (v.maker_mode = 'top15' AND p.maker IN (SELECT maker FROM top15))
         OR (v.maker_mode = 'custom' AND coalesce(len(v.makers), 0) > 0 AND list_contains(v.makers, p.maker))
         OR (v.maker_mode = 'custom' AND coalesce(len(v.makers), 0) = 0 AND p.maker IN (SELECT maker FROM top10)))
    AND p.registrations >= v.min_registrations
    AND (v.growth_lo IS NULL OR v.growth_hi IS NULL
         OR p.qoq_growth_pct BETWEEN v.growth_lo AND v.growth_hi OR p.qoq_growth_pct IS NULL)
)"""

VIEW_FILTERED_SUMMARIES_SQL = "WITH " + _SELECTED_CTE + f"""
SELECT v.view_id, count(s.view_id) AS records, count(DISTINCT s.maker) AS makers,
       count(DISTINCT s.vehicle_type) AS categories, count(DISTINCT s.year_quarter) AS quarters,
       sum(s.registrations) AS volume
FROM {VIEWS} v LEFT JOIN sel s ON s.view_id = v.view_id
GROUP BY v.view_id
"""


def view_kpi_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The headline KPIs of every saved view."""
    return V.view_kpi_summaries(panel(spark, tables_dir), read_table(spark, tables_dir, VIEWS))


VIEW_KPI_SUMMARIES_SQL = (
    "WITH " + _SELECTED_CTE + "," + kpi_select_sql("sel", ["view_id"], keys_from=f"(SELECT view_id FROM {VIEWS})")
)

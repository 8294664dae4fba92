"""Jobs over the order in which export files arrived: unfinished quarters and past versions of the panel."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from regpanel.operators import arrivals
from regpanel.plans.inputs import PANEL_CTE, lines, sql_trim
from regpanel.storage import fresh_location


def latest_quarter_nowcast(
    spark: SparkSession, tables_dir: str, as_of: datetime | None = None, closing_months: int = 3
) -> DataFrame:
    """How large the quarters still being reported will become, per category."""
    return arrivals.latest_quarter_nowcast(lines(spark, tables_dir), as_of, closing_months)


def panel_history(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Every version of the panel's rows with the time it held, written as a table.

    The table goes to ``location``, by default a new folder under the session's checkpoint
    directory; ``panel_as_of`` reads the panel of any past time from it.
    """
    location = location or fresh_location(spark, "panel-history")
    arrivals.panel_history(lines(spark, tables_dir)).write.mode("errorifexists").parquet(location)
    return spark.read.parquet(location)


# Builds the whole panel for every export time, and keeps the rows that differ from the time before.
PANEL_HISTORY_SQL = "WITH " + PANEL_CTE.replace(
    f"SELECT {sql_trim('maker')} AS maker", f"SELECT exported_at, {sql_trim('maker')} AS maker", 1
) + """,
cells AS (
  SELECT exported_at, maker, vehicle_type, year, u.quarter, sum(u.v) AS v
  FROM (SELECT *, unnest([{'quarter': 1, 'v': jan + feb + mar}, {'quarter': 2, 'v': apr + may + jun},
                          {'quarter': 3, 'v': jul + aug + sep}, {'quarter': 4, 'v': oct + nov + dec}]) AS u FROM wide_kept)
  GROUP BY ALL
),
sums AS (
  SELECT moment, maker, vehicle_type, year, quarter, sum(v) AS v
  FROM (SELECT DISTINCT exported_at AS moment FROM cells) JOIN cells ON exported_at <= moment GROUP BY ALL
),
grown AS (
  SELECT *, lag(v) OVER w AS last, CASE WHEN lag(v) OVER w > 0 THEN (v - lag(v) OVER w) / lag(v) OVER w * 100 END AS g
  FROM sums WINDOW w AS (PARTITION BY moment, maker, vehicle_type ORDER BY year, quarter)
),
versions AS (
  SELECT * FROM grown
  WINDOW w AS (PARTITION BY maker, vehicle_type, year, quarter ORDER BY moment)
  QUALIFY coalesce(NOT (abs(v - lag(v) OVER w) < 1e-6 AND coalesce(abs(last - lag(last) OVER w) < 1e-6, last IS NULL AND lag(last) OVER w IS NULL)), true)
)
SELECT maker, vehicle_type, year, quarter, year || '-Q' || quarter AS year_quarter, v AS registrations,
       last AS registrations_last_quarter, g AS qoq_growth_pct, moment AS valid_from,
       lead(moment) OVER (PARTITION BY maker, vehicle_type, year, quarter ORDER BY moment) AS valid_to
FROM versions
"""

"""Jobs that build, clean, load and filter the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regpanel.operators.filters import Selection, apply_selection
from regpanel.operators.ingest import clean_quarterly, monthly_long
from regpanel.plans.inputs import (
    FILTERED_CTE,
    MONTHLY,
    PANEL_CTE,
    QUARTERLY,
    WIDE,
    filtered,
    panel,
    sql_integral,
    sql_number,
    sql_trim,
)
from regpanel.sinks.tables import write_panel_table
from regpanel.sources.monthly import load_monthly_metrics as parse_monthly
from regpanel.sources.panel import load_panel as load_preferred_panel
from regpanel.sources.tables import read_table, table_path


def wide_to_quarterly_panel(spark: SparkSession, tables_dir: str, table_location: str | None = None) -> DataFrame:
    """The panel of the wide export, stored as a table.

    It is built once per version of the export and is the table that every analysis reads.
    With ``table_location`` the panel is also written there, partitioned by year.
    """
    stored = panel(spark, tables_dir)
    return write_panel_table(stored, table_location) if table_location else stored


WIDE_TO_QUARTERLY_PANEL_SQL = "WITH " + PANEL_CTE + " SELECT * FROM p"


def clean_quarterly_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The precomputed quarterly export, cleaned; growth values are kept as given."""
    return clean_quarterly(read_table(spark, tables_dir, QUARTERLY))


_GQ_NUMS = {
    "year": sql_integral(sql_trim("year")),
    "quarter": sql_integral(sql_trim("quarter")),
    "registrations": sql_number(sql_trim("registrations")),
    "registrations_last_quarter": sql_number(sql_trim("registrations_last_quarter")),
    "qoq_growth_pct": sql_number(sql_trim("qoq_growth_pct")),
}

CLEAN_QUARTERLY_PANEL_SQL = f"""
WITH q AS (
  SELECT line_no, {sql_trim('maker')} AS maker, {sql_trim('vehicle_type')} AS vehicle_type,
         {_GQ_NUMS['year']} AS year, {_GQ_NUMS['quarter']} AS quarter,
         {sql_trim('year_quarter')} AS year_quarter,
         {_GQ_NUMS['registrations']} AS registrations,
         {_GQ_NUMS['registrations_last_quarter']} AS registrations_last_quarter,
         {_GQ_NUMS['qoq_growth_pct']} AS qoq_growth_pct,
         region
  FROM {QUARTERLY}
)
SELECT * FROM q
WHERE maker IS NOT NULL AND maker <> '' AND vehicle_type IS NOT NULL AND vehicle_type <> ''
  AND year IS NOT NULL AND registrations IS NOT NULL
"""


def load_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The panel every analysis reads: the precomputed export when readable, else the
    panel built from the wide export."""
    return load_preferred_panel(spark, table_path(tables_dir, QUARTERLY), table_path(tables_dir, WIDE))


LOAD_PANEL_SQL = CLEAN_QUARTERLY_PANEL_SQL


def load_monthly_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly metrics export with its date column parsed leniently."""
    return parse_monthly(read_table(spark, tables_dir, MONTHLY))


_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"
LOAD_MONTHLY_METRICS_SQL = f"""
SELECT line_no,
       CASE WHEN regexp_full_match({sql_trim('date')}, '{_ISO}')
            THEN coalesce(try_strptime({sql_trim('date')}, '%Y-%m-%d %H:%M:%S'),
                          CASE WHEN length({sql_trim('date')}) = 10 THEN try_strptime({sql_trim('date')}, '%Y-%m-%d') END)
       END AS date,
       maker, vehicle_type, region, registrations, registrations_last_month, mom_growth_pct
FROM {MONTHLY}
"""


def monthly_long_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One parsed monthly count per kept wide line and month, with its quarter."""
    return monthly_long(read_table(spark, tables_dir, WIDE))


_MONTH_LIST = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"
MONTHLY_LONG_REGISTRATIONS_SQL = (
    "WITH "
    + PANEL_CTE.replace(
        f"SELECT {sql_trim('maker')} AS maker",
        f"SELECT record_id, {sql_trim('maker')} AS maker",
        1,
    )
    + f"""
SELECT record_id, maker, vehicle_type, year, upper(month) AS month,
       CAST((list_position({_MONTH_LIST}, month) + 2) // 3 AS INTEGER) AS quarter, cell AS registrations
FROM month_cells
"""
)


def filtered_panel(spark: SparkSession, tables_dir: str, selection: Selection | None = None) -> DataFrame:
    """F: the panel of the 15 largest makers (ranked on the whole panel) without negative rows."""
    return filtered(spark, tables_dir, selection)


FILTERED_PANEL_SQL = "WITH " + FILTERED_CTE + " SELECT * FROM f"

# Every control of the selection set: three categories, 2019-2024, the custom
# default (10 largest makers), at least 100 registrations, growth in [-50, 100].
FULL_SELECTION = Selection(
    vehicle_types=("2W", "3W", "4W"),
    year_from=2019,
    year_to=2024,
    maker_mode="custom",
    makers=None,
    min_registrations=100.0,
    growth_range=(-50.0, 100.0),
)


def filtered_panel_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The panel under a selection with every control set (see ``FULL_SELECTION``)."""
    return apply_selection(panel(spark, tables_dir), FULL_SELECTION)


FILTERED_PANEL_SELECTION_SQL = (
    "WITH "
    + PANEL_CTE
    + """,
top10 AS (SELECT maker FROM p GROUP BY maker ORDER BY sum(registrations) DESC, maker LIMIT 10)
SELECT * FROM p
WHERE vehicle_type IN ('2W', '3W', '4W') AND year BETWEEN 2019 AND 2024
  AND maker IN (SELECT maker FROM top10) AND registrations >= 100
  AND (qoq_growth_pct BETWEEN -50 AND 100 OR qoq_growth_pct IS NULL)
"""
)


def maker_scorecard_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The maker scorecard over every maker (negative rows removed), the at-scale table."""
    from regpanel.operators.scorecard import maker_scorecard

    return maker_scorecard(apply_selection(panel(spark, tables_dir), Selection(maker_mode="all")))


def _scorecard_sql(source: str) -> str:
    return f"""
SELECT maker, sum(registrations) AS volume, avg(registrations) AS avg_row,
       count(DISTINCT vehicle_type) AS categories, count(DISTINCT year_quarter) AS quarters,
       max(registrations) AS peak_row, avg(qoq_growth_pct) AS avg_growth,
       stddev_samp(qoq_growth_pct) AS volatility,
       CASE WHEN count(qoq_growth_pct) > 0
            THEN CAST(count(*) FILTER (WHERE qoq_growth_pct > 0) AS DOUBLE) / count(qoq_growth_pct) * 100 END
         AS positive_pct
FROM {source} GROUP BY maker
"""


MAKER_SCORECARD_ALL_SQL = "WITH " + PANEL_CTE + ", a AS (SELECT * FROM p WHERE registrations >= 0)" + _scorecard_sql("a")
MAKER_SCORECARD_SQL = "WITH " + FILTERED_CTE + _scorecard_sql("f")

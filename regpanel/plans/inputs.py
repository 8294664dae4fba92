"""The inputs every job starts from: the panel P and the default-filtered panel F."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regpanel.functions import DECIMAL_PATTERN, WHITE_SPACE
from regpanel.operators.filters import Selection, apply_selection
from regpanel.operators.arrivals import line_totals
from regpanel.sources.panel_store import stored_panel, stored_result
from regpanel.sources.tables import read_table, table_path

WIDE = "registrations_wide"
QUARTERLY = "growth_quarterly"
MONTHLY = "growth_monthly"
VIEWS = "filter_views"


def panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """P: the quarterly panel of the wide export, stored once per version of the export."""
    return stored_panel(spark, table_path(tables_dir, WIDE))


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parsed lines of the wide export (see ``line_totals``), stored once per version of the export."""
    build = lambda: line_totals(read_table(spark, tables_dir, WIDE))
    return stored_result(spark, "lines", [table_path(tables_dir, WIDE)], build, "line-totals-1")


def filtered(spark: SparkSession, tables_dir: str, selection: Selection | None = None) -> DataFrame:
    """F: the panel under a selection (default: the 15 largest makers, no negative rows)."""
    return apply_selection(panel(spark, tables_dir), selection)


# ---- The same inputs in DuckDB SQL, as common table expressions. ----

_WS_SQL = "||".join(f"chr({ord(c)})" for c in WHITE_SPACE)


def sql_trim(expr: str) -> str:
    """DuckDB: strip Unicode white space from both ends."""
    return f"trim({expr}, {_WS_SQL})"


def sql_number(expr: str) -> str:
    """DuckDB: the value of a plain decimal number, else NULL."""
    return (
        f"CASE WHEN regexp_full_match({expr}, '{DECIMAL_PATTERN}') AND isfinite(TRY_CAST({expr} AS DOUBLE)) "
        f"THEN TRY_CAST({expr} AS DOUBLE) END"
    )


def sql_integral(expr: str) -> str:
    """DuckDB: an integral plain decimal number ('2023', '2023.0', '2.023e3') as INTEGER, else NULL."""
    d = f"TRY_CAST({expr} AS DECIMAL(38,28))"
    # the cast rounds after 28 decimals, so the written digits must be those of the value, outer zeros aside
    written = f"trim(regexp_replace({expr}, '[eE].*|[^0-9]', '', 'g'), '0')"
    same = f"{written} = trim(CAST(abs(TRY_CAST({d} AS BIGINT)) AS VARCHAR), '0')"
    return f"CASE WHEN {d} = floor({d}) AND {same} THEN TRY_CAST({d} AS INTEGER) END"


def _sql_cell(col: str) -> str:
    cleaned = f"""replace(replace(replace(replace({col}, ',', ''), ' ', ''), '''', ''), '"', '')"""
    return f"coalesce({sql_number(cleaned)}, 0.0)"


_MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")

# Wide export -> kept lines with parsed cells -> one row per line and month -> panel P.
PANEL_CTE = f"""
wide_lines AS (
  SELECT {sql_trim('maker')} AS maker, {sql_trim('vehicle_type')} AS vehicle_type,
         {sql_integral(sql_trim('year'))} AS year,
         {', '.join(f'{_sql_cell(m)} AS {m}' for m in _MONTHS)}
  FROM {WIDE}
),
wide_kept AS (
  SELECT * FROM wide_lines
  WHERE maker IS NOT NULL AND maker <> '' AND vehicle_type IS NOT NULL AND vehicle_type <> '' AND year IS NOT NULL
),
month_cells AS (
  UNPIVOT wide_kept ON {', '.join(_MONTHS)} INTO NAME month VALUE cell
),
panel_sums AS (
  SELECT maker, vehicle_type, year,
         CAST((list_position({list(_MONTHS)}, month) + 2) // 3 AS INTEGER) AS quarter,
         sum(cell) AS registrations
  FROM month_cells GROUP BY ALL
),
p AS (
  SELECT maker, vehicle_type, year, quarter,
         CAST(year AS VARCHAR) || '-Q' || CAST(quarter AS VARCHAR) AS year_quarter,
         registrations,
         lag(registrations) OVER w AS registrations_last_quarter,
         CASE WHEN lag(registrations) OVER w > 0
              THEN (registrations - lag(registrations) OVER w) / lag(registrations) OVER w * 100 END AS qoq_growth_pct
  FROM panel_sums
  WINDOW w AS (PARTITION BY maker, vehicle_type ORDER BY year, quarter)
)"""

# F: rows of P's 15 largest makers (ties by name) with registrations >= 0.
FILTERED_CTE = (
    PANEL_CTE
    + """,
top15 AS (
  SELECT maker FROM p GROUP BY maker ORDER BY sum(registrations) DESC, maker LIMIT 15
),
f AS (
  SELECT * FROM p WHERE maker IN (SELECT maker FROM top15) AND registrations >= 0
)"""
)

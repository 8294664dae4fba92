"""Jobs that check the delivered data before analyses trust it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regpanel.functions import WHITE_SPACE
from regpanel.operators import quality as Q
from regpanel.operators.ingest import clean_quarterly
from regpanel.operators.late import late_export_report as late_report
from regpanel.operators.late import late_growth_changes
from regpanel.operators.names import maker_name_matches as name_matches
from regpanel.operators.offices import office_coverage as coverage
from regpanel.plans.inputs import PANEL_CTE, QUARTERLY, WIDE, panel, sql_integral, sql_number, sql_trim
from regpanel.plans.panel import CLEAN_QUARTERLY_PANEL_SQL
from regpanel.sources.tables import read_table
from regpanel.storage import fresh_location

OFFICES = "office_register"

_MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")
_BARE = {m: f"translate({m}, ', ''\"', '')" for m in _MONTHS}
_KEPT = (
    f"coalesce({sql_trim('maker')} <> '' AND {sql_trim('vehicle_type')} <> '' "
    f"AND {sql_integral(sql_trim('year'))} IS NOT NULL, false)"
)


def ingest_quality_report(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Per export file, what the panel build drops, reads as zero or counts twice.

    The dropped lines are written unchanged, with the reason, to ``quarantine``, by default a
    new folder under the session's checkpoint directory.
    """
    wide = read_table(spark, tables_dir, WIDE)
    Q.dropped_lines(wide).write.mode("errorifexists").parquet(quarantine or fresh_location(spark, "quarantined-lines"))
    return Q.ingest_quality(wide)


INGEST_QUALITY_REPORT_SQL = f"""
WITH l AS (
  SELECT source_file, {_KEPT} AS kept, row_number() OVER (PARTITION BY record_id) > 1 AS repeated,
         {' + '.join(f"CAST(coalesce({c}, '') = '' AS INTEGER)" for c in _BARE.values())} AS blank,
         {' + '.join(f"CAST({sql_number(c)} IS NOT NULL AS INTEGER)" for c in _BARE.values())} AS numbers,
         {' + '.join(f"coalesce({sql_number(c)}, 0)" for c in _BARE.values())} AS volume
  FROM {WIDE}
)
SELECT source_file, count(*) AS lines, count(*) FILTER (NOT kept) AS dropped_lines,
       coalesce(sum(blank) FILTER (kept), 0) AS blank_cells,
       coalesce(sum(12 - blank - numbers) FILTER (kept), 0) AS unreadable_cells,
       count(*) FILTER (repeated) AS repeated_lines,
       coalesce(sum(volume) FILTER (kept AND repeated), 0) AS repeated_volume
FROM l GROUP BY source_file
"""


def maker_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every maker name of the panel with its main spelling, the one with the largest volume."""
    return Q.maker_spellings(panel(spark, tables_dir))


MAKER_SPELLINGS_SQL = "WITH " + PANEL_CTE + f""",
v AS (SELECT maker, translate(lower(maker), {"||".join(f"chr({ord(c)})" for c in WHITE_SPACE)}, '') AS name,
             sum(registrations) AS volume FROM p GROUP BY maker)
SELECT maker, first_value(maker) OVER (PARTITION BY name ORDER BY volume DESC, maker) AS main_maker,
       count(*) OVER (PARTITION BY name) AS spellings, volume, sum(volume) OVER (PARTITION BY name) AS name_volume
FROM v
"""


def maker_name_matches(spark: SparkSession, tables_dir: str, max_edit_pct: int = 10) -> DataFrame:
    """Maker names that are probably misspellings of another maker's."""
    return name_matches(maker_spellings(spark, tables_dir), max_edit_pct)


def panel_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The precomputed panel against the one built from the wide export, key by key."""
    return Q.panel_reconciliation(clean_quarterly(read_table(spark, tables_dir, QUARTERLY)), panel(spark, tables_dir))


PANEL_RECONCILIATION_SQL = "WITH " + PANEL_CTE + f""",
a AS (SELECT maker, vehicle_type, year, quarter, sum(registrations) AS precomputed
      FROM ({CLEAN_QUARTERLY_PANEL_SQL}) GROUP BY ALL),
b AS (SELECT maker, vehicle_type, year, quarter, registrations AS derived FROM p)
SELECT coalesce(a.maker, b.maker) AS maker, coalesce(a.vehicle_type, b.vehicle_type) AS vehicle_type,
       coalesce(a.year, b.year) AS year, coalesce(a.quarter, b.quarter) AS quarter,
       precomputed, derived, precomputed - derived AS difference,
       CASE WHEN b.maker IS NULL THEN 'precomputed only' WHEN a.maker IS NULL THEN 'derived only'
            WHEN abs(precomputed - derived) < 1e-6 THEN 'equal' ELSE 'different' END AS status
FROM a FULL JOIN b ON a.maker = b.maker AND a.vehicle_type = b.vehicle_type AND a.year = b.year
                  AND a.quarter IS NOT DISTINCT FROM b.quarter
"""


def office_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per office the makers and categories it reported and the quarters that are missing."""
    return coverage(read_table(spark, tables_dir, WIDE), read_table(spark, tables_dir, OFFICES))


OFFICE_COVERAGE_SQL = f"""
WITH l AS (
  SELECT {sql_trim('office_code')} AS office_code, {sql_trim('state')} AS state, {_KEPT} AS kept,
         {sql_trim('maker')} AS maker, {sql_trim('vehicle_type')} AS vehicle_type,
         {sql_integral(sql_trim('year'))} AS year,
         {', '.join(f'greatest({", ".join(sql_number(_BARE[m]) for m in _MONTHS[3 * q : 3 * q + 3])}) AS q{q + 1}' for q in range(4))}
  FROM {WIDE}
),
r AS (SELECT DISTINCT office_code, year, CAST(right(q, 1) AS INTEGER) AS quarter
      FROM (UNPIVOT (SELECT office_code, year, q1, q2, q3, q4 FROM l WHERE kept) ON q1, q2, q3, q4 INTO NAME q VALUE v)
      WHERE v >= 0),
named AS (SELECT office_code, min(state) AS state, count(DISTINCT maker) FILTER (kept) AS makers,
                 count(DISTINCT vehicle_type) FILTER (kept) AS categories
          FROM l WHERE office_code <> '' GROUP BY office_code),
offices AS (
  SELECT office_id, {sql_trim('office_code')} AS office_code, {sql_trim('state')} AS state, opened_on, closed_on
  FROM {OFFICES}
  UNION ALL
  SELECT NULL, office_code, state, NULL, NULL FROM named
  WHERE office_code NOT IN (SELECT {sql_trim('office_code')} FROM {OFFICES})
),
gaps AS (
  SELECT o.office_id, o.office_code, a.year, a.quarter
  FROM offices o JOIN (SELECT DISTINCT year, quarter FROM r) a
    ON (o.opened_on IS NULL OR a.year * 4 + a.quarter >= year(o.opened_on) * 4 + quarter(o.opened_on))
   AND (o.closed_on IS NULL OR a.year * 4 + a.quarter <= year(o.closed_on) * 4 + quarter(o.closed_on))
  WHERE NOT EXISTS (FROM r WHERE r.office_code = o.office_code AND r.year = a.year AND r.quarter = a.quarter)
)
SELECT o.office_id, o.office_code, o.state, coalesce(n.makers, 0) AS makers, coalesce(n.categories, 0) AS categories,
       count(g.year) AS missing,
       coalesce(string_agg(g.year || '-Q' || g.quarter, ', ' ORDER BY g.year, g.quarter), '') AS missing_quarters
FROM offices o LEFT JOIN named n ON n.office_code = o.office_code
     LEFT JOIN gaps g ON g.office_code = o.office_code AND g.office_id IS NOT DISTINCT FROM o.office_id
GROUP BY ALL
"""


def late_export_report(
    spark: SparkSession, tables_dir: str, closing_months: int = 3, changes_location: str | None = None
) -> DataFrame:
    """Per export file its late lines and how many reported growth values they changed.

    A year is closed ``closing_months`` after its end. Every changed value, old and new, is
    written with its file to ``changes_location``, by default a new folder under the
    session's checkpoint directory.
    """
    wide = read_table(spark, tables_dir, WIDE)
    location = changes_location or fresh_location(spark, "late-growth-changes")
    late_growth_changes(wide, closing_months).write.mode("errorifexists").parquet(location)
    return late_report(wide, spark.read.parquet(location), closing_months)


# Builds the panel twice for every file: over all earlier lines, and with the file's late lines added.
LATE_EXPORT_REPORT_SQL = "WITH " + PANEL_CTE.replace(
    f"SELECT {sql_trim('maker')} AS maker", f"SELECT source_file, exported_at, {sql_trim('maker')} AS maker", 1
) + f""",
files AS (SELECT source_file, count(*) AS lines, row_number() OVER (ORDER BY min(exported_at), source_file) AS n
          FROM {WIDE} GROUP BY source_file),
kept AS (SELECT n, exported_at AT TIME ZONE 'UTC' >= make_timestamp(CAST(year AS BIGINT) + 1, 4, 1, 0, 0, 0) AS late, w.*
         FROM wide_kept w JOIN files USING (source_file)),
cells AS (
  SELECT n, late, maker, vehicle_type, year, u.quarter, sum(u.v) AS v
  FROM (SELECT *, unnest([{{'quarter': 1, 'v': jan + feb + mar}}, {{'quarter': 2, 'v': apr + may + jun}},
                          {{'quarter': 3, 'v': jul + aug + sep}}, {{'quarter': 4, 'v': oct + nov + dec}}]) AS u FROM kept)
  GROUP BY ALL
),
sums AS (
  SELECT f.n AS file, false AS added, maker, vehicle_type, year, quarter, sum(v) AS v
  FROM files f JOIN cells c ON c.n < f.n GROUP BY ALL
  UNION ALL
  SELECT f.n, true, maker, vehicle_type, year, quarter, sum(v)
  FROM files f JOIN cells c ON c.n < f.n OR c.n = f.n AND c.late GROUP BY ALL
),
growth AS (
  SELECT *, CASE WHEN lag(v) OVER w > 0 THEN (v - lag(v) OVER w) / lag(v) OVER w * 100 END AS g
  FROM sums WINDOW w AS (PARTITION BY file, added, maker, vehicle_type ORDER BY year, quarter)
),
changed AS (
  SELECT a.file, count(*) AS growth_changed
  FROM growth a JOIN growth b USING (file, maker, vehicle_type, year, quarter)
  WHERE NOT a.added AND b.added AND (abs(a.g - b.g) > 1e-6 OR (a.g IS NULL) <> (b.g IS NULL))
  GROUP BY a.file
),
late AS (SELECT n, count(*) AS late_lines FROM kept WHERE late GROUP BY n)
SELECT source_file, lines, coalesce(late_lines, 0) AS late_lines, coalesce(growth_changed, 0) AS growth_changed
FROM files LEFT JOIN late USING (n) LEFT JOIN changed ON changed.file = files.n
"""

"""Export jobs: write the panel under a selection to a new folder and return what was written, read back.

F is the panel under the given selection, by default the 15 largest makers without negative rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from regpanel.operators.filters import Selection, apply_selection
from regpanel.plans.inputs import VIEWS, panel
from regpanel.plans.panel import FILTERED_PANEL_SQL
from regpanel.sinks import export as X
from regpanel.sources.tables import read_table
from regpanel.storage import fresh_location

def _inputs(spark: SparkSession, tables_dir: str, selection: Selection):
    p = panel(spark, tables_dir)
    return p, apply_selection(p, selection)


def export_panel_csv(
    spark: SparkSession, tables_dir: str, path: str | None = None, selection: Selection = Selection()
) -> DataFrame:
    """Writes F as sorted CSV part files with a header and returns the files read back."""
    _, f = _inputs(spark, tables_dir, selection)
    path = path or fresh_location(spark, "export-csv")
    X.export_csv(f, path)
    return X.read_csv_export(spark, path)


EXPORT_PANEL_CSV_SQL = FILTERED_PANEL_SQL


def export_panel_json(
    spark: SparkSession, tables_dir: str, path: str | None = None, selection: Selection = Selection()
) -> DataFrame:
    """Writes F as sorted JSON Lines with explicit nulls and returns the files read back."""
    _, f = _inputs(spark, tables_dir, selection)
    path = path or fresh_location(spark, "export-json")
    X.export_json(f, path)
    return X.read_json_export(spark, path)


EXPORT_PANEL_JSON_SQL = FILTERED_PANEL_SQL


def export_panel_csv_with_metadata(
    spark: SparkSession,
    tables_dir: str,
    path: str | None = None,
    as_of: datetime | None = None,
    selection: Selection = Selection(),
) -> DataFrame:
    """CSV export of F plus its ``#`` metadata sidecar; returns the sidecar lines."""
    p, f = _inputs(spark, tables_dir, selection)
    path = path or fresh_location(spark, "export-csv-meta")
    return X.export_csv_with_metadata(f, p, path, selection, as_of or datetime.now())


def export_panel_json_with_manifest(
    spark: SparkSession,
    tables_dir: str,
    path: str | None = None,
    as_of: datetime | None = None,
    selection: Selection = Selection(),
) -> DataFrame:
    """JSON export of F plus its manifest; returns the manifest row."""
    p, f = _inputs(spark, tables_dir, selection)
    path = path or fresh_location(spark, "export-json-manifest")
    return X.export_json_with_manifest(f, p, path, selection, as_of or datetime.now())


def export_summary(
    spark: SparkSession, tables_dir: str, as_of: datetime | None = None, selection: Selection = Selection()
) -> DataFrame:
    """Metric/value summary of an export of F."""
    p, f = _inputs(spark, tables_dir, selection)
    return X.export_summary(f, p, selection, as_of or datetime.now())


def export_saved_views(
    spark: SparkSession, tables_dir: str, path: str | None = None, as_of: datetime | None = None
) -> DataFrame:
    """JSON export of the panel under every saved view; returns one manifest row per view."""
    path = path or fresh_location(spark, "export-views")
    return X.export_views_json(panel(spark, tables_dir), read_table(spark, tables_dir, VIEWS), path, as_of or datetime.now())

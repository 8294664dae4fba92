"""The panel every analysis reads: precomputed when available, else built from the wide export."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regpanel import schema as S
from regpanel.operators.ingest import clean_quarterly, wide_to_quarterly
from regpanel.sources.tables import read_export
from regpanel.storage import materialize

# Columns of the loaded panel: the panel plus the precomputed export's line id and region.
LOADED_PANEL_TYPES = (
    ("line_no", "bigint"),
    (S.MAKER, "string"),
    (S.VEHICLE_TYPE, "string"),
    (S.YEAR, "int"),
    (S.QUARTER, "int"),
    (S.YEAR_QUARTER, "string"),
    (S.REGISTRATIONS, "double"),
    (S.LAST_QUARTER, "double"),
    (S.GROWTH, "double"),
    ("region", "string"),
)


# What an unreadable or unusable input raises: Spark's own errors, and Java's for corrupt files.
READ_ERRORS = (PySparkException, Py4JJavaError, OSError, ValueError)


class PanelUnavailableError(RuntimeError):
    """Raised when neither the precomputed panel nor the wide export can be read."""


def _try_read(spark: SparkSession, path: str, fmt: str) -> tuple[DataFrame | None, Exception | None]:
    try:
        df = read_export(spark, path, fmt)
        df.schema  # resolves the files and their footers now rather than at the first action
        return df, None
    except READ_ERRORS as err:
        return None, err


def _store_readable(cleaned: DataFrame) -> tuple[DataFrame | None, Exception | None]:
    """The rows of ``cleaned`` stored, or the error that reading some of their files gave."""
    try:
        return materialize(cleaned, "precomputed-panel"), None
    except (PySparkException, Py4JJavaError) as err:
        if "FAILED_READ_FILE" not in str(err):
            raise
        return None, err


def load_panel(
    spark: SparkSession,
    quarterly_path: str,
    wide_path: str,
    fmt: str = "parquet",
) -> DataFrame:
    """The quarterly panel, preferring the precomputed export at ``quarterly_path``.

    When every file of that export can be read, the result is its cleaned form, stored under the
    checkpoint directory, and the wide export is not touched. Otherwise, also when only one file
    of several is corrupt, the panel is built from the wide export at ``wide_path``, with
    ``line_no`` and ``region`` null. Fails with :class:`PanelUnavailableError` naming
    both inputs when neither can be read.
    """
    quarterly, q_err = _try_read(spark, quarterly_path, fmt)
    if quarterly is not None:
        try:
            cleaned = clean_quarterly(quarterly)
        except READ_ERRORS as err:
            q_err = err
        else:
            columns = [
                (F.col(name) if name in cleaned.columns else F.lit(None)).cast(kind).alias(name)
                for name, kind in LOADED_PANEL_TYPES
            ]
            stored, q_err = _store_readable(cleaned.select(*columns))
            if stored is not None:
                return stored
    wide, w_err = _try_read(spark, wide_path, fmt)
    if wide is None:
        raise PanelUnavailableError(
            f"cannot read the precomputed panel at {quarterly_path!r} ({q_err}) "
            f"nor the wide export at {wide_path!r} ({w_err})"
        )
    panel = wide_to_quarterly(wide)
    return panel.select(
        F.lit(None).cast("bigint").alias("line_no"),
        *S.PANEL_COLUMNS,
        F.lit(None).cast("string").alias("region"),
    )

"""Batch merges of newly arrived export files into a stored quarterly panel.

Each run reads the stored panel and the list of export files already merged (both
parts of one committed version), finds the files not merged yet from two narrow columns,
reads only the lines exported in their period, folds those of the new files
into quarter totals, adds those to the stored totals, and recomputes growth in one
shuffle by series. Only the buckets of series with new lines are read and written. The
changed buckets and the extended file list are committed together as the next version, so a
run stopped part-way leaves no trace and the rerun neither skips nor repeats a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regpanel import schema as S
from regpanel.operators.ingest import quarterly_sums
from regpanel.storage import materialize
from regpanel.streaming.buckets import BucketedPanel

SERIES = list(S.SERIES_KEYS)
KEYS = list(S.PANEL_KEYS)
FILE_COLUMN = "source_file"
TIME_COLUMN = "exported_at"


def unmerged_files(wide: DataFrame, merged: DataFrame, file_column: str = FILE_COLUMN) -> DataFrame:
    """The export files of ``wide`` that ``merged`` does not list, each with the times (in
    microseconds) of its first and last line; the times are null without an export time."""
    time = F.unix_micros(TIME_COLUMN) if TIME_COLUMN in wide.columns else F.lit(None).cast("bigint")
    files = wide.groupBy(file_column).agg(F.min(time).alias("first"), F.max(time).alias("last"))
    return files.join(merged, file_column, "left_anti")


def lines_of_files(wide: DataFrame, files: DataFrame, file_column: str = FILE_COLUMN) -> DataFrame:
    """The lines of ``files`` (see :func:`unmerged_files`). The scan is limited to their
    export period, so row groups of other periods are skipped; lines without a time are read."""
    first, last = files.agg(F.min("first"), F.max("last")).first()
    if first is not None:
        time = F.col(TIME_COLUMN)
        period = time.between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last)))
        wide = wide.where(period | time.isNull())
    return wide.join(files, file_column, "left_semi")


def merge_new_exports(wide: DataFrame, store_location: str, file_column: str = FILE_COLUMN) -> DataFrame:
    """Merges lines of export files not merged before into the panel stored at
    ``store_location`` and returns the stored panel after the run."""
    spark = wide.sparkSession
    panel = BucketedPanel(spark, store_location, also=("files",))
    latest = panel.latest()
    merged = panel.table.read(latest, "files") if latest else spark.createDataFrame([], f"`{file_column}` string")
    new_files = materialize(unmerged_files(wide, merged, file_column), "unmerged-files")
    if new_files.isEmpty():
        return panel.read()
    new_lines = wide if latest is None else lines_of_files(wide, new_files, file_column)
    added = materialize(quarterly_sums(new_lines), "added-quarters")
    files = merged.unionByName(new_files.select(file_column))
    panel.merge((latest.number if latest else 0) + 1, added, summed, files=files)
    return panel.read()


def summed(stored: DataFrame, added: DataFrame) -> DataFrame:
    """Stored and added totals summed per panel key, partitioned by series."""
    both = stored.unionByName(added).repartition(*SERIES)
    return both.groupBy(*KEYS).agg(F.sum(S.REGISTRATIONS).alias(S.REGISTRATIONS))

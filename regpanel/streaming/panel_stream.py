"""Structured Streaming jobs over arriving wide export files.

Each micro-batch of files is summed by itself and added to the totals in a versioned table,
so those totals are the only state and no second copy of them is kept by the stream. Lines for
quarters years back still count. The panel's table rewrites only the buckets with changed series.
A batch whose number is already committed is skipped, so a batch replayed after a failure is not
counted twice. Together with the stream checkpoint, which gives a replayed batch the same files,
this gives exactly-once results across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from regpanel import schema as S
from regpanel.operators.ingest import line_quarters, period_label, quarterly_sums, require_month_columns
from regpanel.streaming.buckets import PLACES, BucketedPanel
from regpanel.streaming.incremental import summed
from regpanel.streaming.versioned import VersionedTable

SERIES = list(S.SERIES_KEYS)
KEYS = list(S.PANEL_KEYS)


def _file_stream(
    spark: SparkSession, source: str, schema: StructType, fmt: str, max_files_per_trigger: int
) -> DataFrame:
    require_month_columns(schema.fieldNames())
    reader = spark.readStream.format(fmt).schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        reader = reader.option("header", True).option("escape", '"')
    return reader.load(source)


def _start(lines: DataFrame, sink, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = lines.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _newest(stored: DataFrame, changed: DataFrame) -> DataFrame:
    """One total per panel key, the changed one if there is one, partitioned by series."""
    both = stored.withColumn("_src", F.lit(0)).unionByName(changed.withColumn("_src", F.lit(1)))
    return both.repartition(*SERIES).groupBy(*KEYS).agg(F.max_by(S.REGISTRATIONS, "_src").alias(S.REGISTRATIONS))


def merge_panel_totals(panel: BucketedPanel, changed: DataFrame, batch_id: int, combine=_newest) -> None:
    """Merges quarter totals into the stored panel and recomputes growth.

    By default they replace the stored totals of their keys; ``combine`` may add them instead.
    Only the buckets with changed series are read and written. Their stored and changed totals
    are partitioned by series once, and the growth window runs on that same partitioning.
    """
    latest = panel.latest()
    if latest is not None and latest.number >= batch_id:
        return
    panel.merge(batch_id, changed.select(*KEYS, F.col(S.REGISTRATIONS).cast("double").alias(S.REGISTRATIONS)), combine)


def start_panel_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    panel_location: str,
    checkpoint: str,
    fmt: str = "parquet",
    max_files_per_trigger: int = 1,
    available_now: bool = True,
    keep_versions: int = 20,
) -> StreamingQuery:
    """Keeps the quarterly panel at ``panel_location`` current as wide export files land in ``source``.

    ``available_now`` processes every file present and stops (a scheduled catch-up run);
    otherwise the query keeps running with a 30 second trigger. Every batch writes a new
    version of the buckets that it changes; the last ``keep_versions`` of this run stay, and all that they need.
    """
    lines = _file_stream(spark, source, schema, fmt, max_files_per_trigger)
    panel = BucketedPanel(spark, panel_location, keep=keep_versions)

    def sink(batch: DataFrame, batch_id: int) -> None:
        added = quarterly_sums(batch).persist()  # read for the changed buckets and for their new rows
        try:
            merge_panel_totals(panel, added, batch_id, summed)
        finally:
            added.unpersist()

    return _start(lines, sink, checkpoint, available_now)


def read_stream_result(spark: SparkSession, location: str) -> DataFrame | None:
    """The latest committed result written by a stream job, or None before the first batch."""
    table = VersionedTable(spark, location)
    latest = table.latest()
    if latest and table.has(latest, PLACES):
        return BucketedPanel(spark, location).read()
    return table.read(latest) if latest else None


def add_category_volumes(table: VersionedTable, lines: DataFrame, batch_id: int) -> None:
    """Adds the volumes of new wide lines to the stored trend table, in one shuffle of partial sums."""
    latest = table.latest()
    if latest is not None and latest.number >= batch_id:
        return
    keys = [S.YEAR_QUARTER, S.VEHICLE_TYPE]
    quarters = line_quarters(lines).withColumn(S.YEAR_QUARTER, period_label(S.YEAR, S.QUARTER))
    volumes = quarters.select(*keys, F.col(S.REGISTRATIONS).alias("volume"))
    if latest is not None:
        volumes = table.read(latest).unionByName(volumes)
    table.write(batch_id, {"data": volumes.groupBy(*keys).agg(F.sum("volume").alias("volume"))})


def start_category_trend_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    trend_location: str,
    checkpoint: str,
    fmt: str = "parquet",
    max_files_per_trigger: int = 1,
    available_now: bool = True,
    keep_versions: int = 20,
) -> StreamingQuery:
    """Keeps volume per quarter label and category current as wide export files land.

    Versions are kept as by :func:`start_panel_stream`.
    """
    lines = _file_stream(spark, source, schema, fmt, max_files_per_trigger)
    table = VersionedTable(spark, trend_location, keep=keep_versions)
    return _start(lines, lambda batch, batch_id: add_category_volumes(table, batch, batch_id), checkpoint, available_now)

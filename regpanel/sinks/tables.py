"""The stored panel table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regpanel import schema as S


def write_panel_table(panel: DataFrame, location: str) -> DataFrame:
    """Writes the panel as Parquet partitioned by year and returns the stored rows.

    Partitioning by year lets year-range selections prune whole folders; rows inside a
    partition are sorted by the panel key so readers can skip row groups by maker.
    Fails if ``location`` already exists.
    """
    (
        panel.sortWithinPartitions(S.YEAR, S.MAKER, S.VEHICLE_TYPE, S.QUARTER)
        .write.mode("errorifexists")
        .partitionBy(S.YEAR)
        .parquet(location)
    )
    return read_panel_table(panel.sparkSession, location)


def read_panel_table(spark, location: str) -> DataFrame:
    """Reads a stored panel back with the panel's column order and types."""
    return cast_panel(spark.read.parquet(location))


def cast_panel(stored: DataFrame) -> DataFrame:
    """The panel columns of ``stored`` in panel order and types."""
    return stored.select(*[F.col(c).cast(t).alias(c) for c, t in _PANEL_TYPES])


_PANEL_TYPES = [
    (S.MAKER, "string"),
    (S.VEHICLE_TYPE, "string"),
    (S.YEAR, "int"),
    (S.QUARTER, "int"),
    (S.YEAR_QUARTER, "string"),
    (S.REGISTRATIONS, "double"),
    (S.LAST_QUARTER, "double"),
    (S.GROWTH, "double"),
]

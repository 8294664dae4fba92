"""Dataset profiles, headline counts and the selectable values of each dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regpanel import schema as S
from regpanel.operators.common import grouped
from regpanel.storage import materialize


def dataset_profile(panel: DataFrame) -> DataFrame:
    """Row count, year span, exact distinct makers, categories and quarters, and the
    sorted category list of the whole panel; one row.

    Categories and quarters are small fixed domains, so they are counted from bounded
    sets; makers grow with the data and use Spark's distinct aggregation.
    """
    return panel.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(S.YEAR).alias("first_year"),
        F.max(S.YEAR).alias("last_year"),
        F.count_distinct(S.MAKER).alias("makers"),
        F.size(F.collect_set(S.VEHICLE_TYPE)).cast("bigint").alias("categories"),
        F.size(F.collect_set(S.YEAR_QUARTER)).cast("bigint").alias("quarters"),
        F.array_join(F.array_sort(F.collect_set(S.VEHICLE_TYPE)), ", ").alias("category_list"),
    )


def filtered_summary(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Record count, distinct makers, categories and quarters, and volume (null when empty)."""
    return grouped(df, by).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(S.MAKER).alias("makers"),
        F.size(F.collect_set(S.VEHICLE_TYPE)).cast("bigint").alias("categories"),
        F.size(F.collect_set(S.YEAR_QUARTER)).cast("bigint").alias("quarters"),
        F.sum(S.REGISTRATIONS).alias("volume"),
    )


def ordinal_positions(values: DataFrame, col: str, name: str = "position") -> DataFrame:
    """Numbers the distinct values of ``col`` from 1 in ascending order, without one task
    seeing every value.

    Values are range-partitioned, numbered within each range, and shifted by the count
    of all lower ranges (a table with one row per range). Runs eagerly up to the stored
    range tags.
    """
    # The range a value landed in is fixed by storing the tagged values once.
    ranged = materialize(values.repartitionByRange(col).withColumn("_range", F.spark_partition_id()), "ranges")
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_range").orderBy(col)))
    sizes = local.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).select("_range", "_offset")
    return local.join(F.broadcast(offsets), "_range").select(
        *[c for c in values.columns], (F.col("_offset") + F.col("_local")).cast("int").alias(name)
    )


def dimension_values(panel: DataFrame) -> DataFrame:
    """The selectable values of each dimension, sorted: categories and makers by code
    point, years numerically. Columns: dimension, value (text), position."""
    cats = panel.select(F.col(S.VEHICLE_TYPE).alias("value")).distinct()
    years = panel.select(F.col(S.YEAR).alias("_year")).distinct()
    makers = panel.select(F.col(S.MAKER).alias("value")).distinct()
    # Categories and years are small fixed domains; makers grow with the data.
    cat_pos = cats.withColumn("position", F.row_number().over(Window.orderBy("value")).cast("int"))
    year_pos = years.select(
        F.col("_year").cast("string").alias("value"),
        F.row_number().over(Window.orderBy("_year")).cast("int").alias("position"),
    )
    maker_pos = ordinal_positions(makers, "value")
    return (
        cat_pos.select(F.lit("vehicle_type").alias("dimension"), "value", "position")
        .unionByName(year_pos.select(F.lit("year").alias("dimension"), "value", "position"))
        .unionByName(maker_pos.select(F.lit("maker").alias("dimension"), "value", "position"))
    )

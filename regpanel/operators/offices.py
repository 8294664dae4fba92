"""Which quarters, makers and categories every registration office has reported."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regpanel import schema as S
from regpanel.functions import bare_cell, is_present, lenient_double, lenient_integral, trim_unicode
from regpanel.operators.ingest import month_columns, require_month_columns, trim_headers
from regpanel.operators.quality import drop_reason
from regpanel.storage import materialize


def _reported_quarters(wide: DataFrame) -> Column:
    """The (year, quarter) pairs of a line that have a plain number of 0 or more in a month cell."""
    by_quarter: dict[int, list[Column]] = {}
    for month, name in month_columns(wide):
        by_quarter.setdefault((month + 2) // 3, []).append(bare_cell(f"`{name}`"))
    year = lenient_integral(trim_unicode(S.YEAR)).alias("year")
    pairs = [
        F.when(F.exists(F.array(*cells), lambda c: lenient_double(c) >= 0), F.struct(year, F.lit(quarter).alias("quarter")))
        for quarter, cells in by_quarter.items()
    ]
    return F.array_compact(F.array(*pairs))


def office_coverage(wide: DataFrame, register: DataFrame) -> DataFrame:
    """Per office, the makers and categories it reported and the quarters it did not report.

    One row per row of ``register`` (``office_id``, ``office_code``, ``state``, ``opened_on``,
    ``closed_on``) and one per office code that only ``wide`` names; these have no office_id.
    A quarter is missing if any line of the table reports it, none of this office does, and
    the office was open in it; without opening or closing date it counts as open.

    Lines are first folded per office, maker and category, so a busy office spreads over all
    tasks; the folded rows are stored once, since both the table's and the offices' quarters
    come from them. Sets of quarters hold at most four entries per reported year.
    """
    wide = trim_headers(wide)
    require_month_columns(wide.columns)
    kept = drop_reason() == ""
    no_quarters = F.expr("cast(array() AS array<struct<year: int, quarter: int>>)")
    lines = wide.select(
        trim_unicode("office_code").alias("office_code"),
        trim_unicode("state").alias("state"),
        F.when(kept, trim_unicode(S.MAKER)).alias(S.MAKER),
        F.when(kept, trim_unicode(S.VEHICLE_TYPE)).alias(S.VEHICLE_TYPE),
        F.when(kept, _reported_quarters(wide)).otherwise(no_quarters).alias("quarters"),
    )
    quarters = F.array_distinct(F.flatten(F.collect_set("quarters"))).alias("quarters")
    folded = lines.groupBy("office_code", S.MAKER, S.VEHICLE_TYPE).agg(F.min("state").alias("state"), quarters)
    folded = materialize(folded, "office-lines")
    every_quarter = folded.agg(quarters).scalar()
    offices = folded.where(is_present("office_code")).groupBy("office_code").agg(
        F.min("state").alias("line_state"),
        F.count_distinct(S.MAKER).alias("makers"),
        F.count_distinct(S.VEHICLE_TYPE).alias("categories"),
        quarters,
    )
    known = register.select(
        "office_id",
        trim_unicode("office_code").alias("office_code"),
        trim_unicode("state").alias("state"),
        *[F.struct(F.year(day).alias("year"), F.quarter(day).alias("quarter")).alias(day) for day in ("opened_on", "closed_on")],
    )

    def was_open(quarter: Column) -> Column:
        opened, closed = F.col("opened_on"), F.col("closed_on")
        after = opened["year"].isNull() | (quarter >= opened)
        return F.coalesce(after & (closed["year"].isNull() | (quarter <= closed)), F.lit(True))

    missing = F.array_except(F.filter("every_quarter", was_open), F.coalesce("quarters", no_quarters))
    label = lambda q: F.concat(q["year"].cast("string"), F.lit("-Q"), q["quarter"].cast("string"))
    joined = known.join(offices, "office_code", "full").withColumn("every_quarter", every_quarter)
    return joined.withColumn("missing", F.array_sort(missing)).select(
        "office_id",
        "office_code",
        F.when(F.col("office_id").isNull(), F.col("line_state")).otherwise(F.col("state")).alias("state"),
        F.coalesce("makers", F.lit(0)).cast("long").alias("makers"),
        F.coalesce("categories", F.lit(0)).cast("long").alias("categories"),
        F.size("missing").cast("long").alias("missing"),
        F.array_join(F.transform("missing", label), ", ").alias("missing_quarters"),
    )

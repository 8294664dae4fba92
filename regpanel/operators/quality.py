"""Checks of the delivered data: unusable lines and cells, split maker names, diverging panels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regpanel import schema as S
from regpanel.functions import WHITE_SPACE, bare_cell, is_present, lenient_double, lenient_integral, trim_unicode
from regpanel.operators.ingest import month_columns, require_month_columns, trim_headers

#: Relative difference below which two sums count as equal.
ROUNDING = 1e-9


def same_number(a: Column, b: Column) -> Column:
    """True for equal numbers, rounding noise aside; null when either is null."""
    return F.abs(a - b) <= ROUNDING * F.greatest(F.abs(a), F.abs(b), F.lit(1.0))


def drop_reason() -> Column:
    """Why the panel build drops a wide line; empty for a line that it keeps."""
    return F.concat_ws(
        ", ",
        F.when(~is_present(trim_unicode(S.MAKER)), "missing maker"),
        F.when(~is_present(trim_unicode(S.VEHICLE_TYPE)), "missing category"),
        F.when(lenient_integral(trim_unicode(S.YEAR)).isNull(), "missing year"),
    )


def dropped_lines(wide: DataFrame) -> DataFrame:
    """The lines that the panel build drops, unchanged, with the ``reason``."""
    return wide.withColumn("reason", drop_reason()).where("reason <> ''")


def ingest_quality(wide: DataFrame) -> DataFrame:
    """Per export file, what the panel build drops, reads as zero or counts twice.

    Blank and unreadable month cells are counted on kept lines only; both read as 0. Lines
    with equal ``record_id`` are copies of one line; those beyond the first are repeated, and
    ``repeated_volume`` is what they add to the panel. Lines are first folded per record, so
    a file with many lines spreads over all tasks.
    """
    wide = trim_headers(wide)
    require_month_columns(wide.columns)
    cells = F.array(*[bare_cell(f"`{name}`") for _, name in month_columns(wide)])
    numbers = F.filter(F.transform("cells", lenient_double), lambda n: n.isNotNull())
    lines = wide.select("source_file", "record_id", (drop_reason() == "").alias("kept"), cells.alias("cells"))
    lines = lines.withColumn("numbers", numbers).select(
        "source_file",
        "record_id",
        "kept",
        F.size(F.filter("cells", lambda c: F.coalesce(c, F.lit("")) == "")).alias("blank"),
        (F.size("cells") - F.size("numbers")).alias("no_number"),
        F.aggregate("numbers", F.lit(0.0), lambda total, n: total + n).alias("volume"),
    )
    kept = lambda value: F.coalesce(F.sum(F.when(F.col("kept"), value)), F.lit(0))
    records = lines.groupBy("source_file", "record_id").agg(
        F.count("*").alias("lines"),
        F.count_if(~F.col("kept")).alias("dropped"),
        kept(F.col("blank")).alias("blank"),
        kept(F.col("no_number") - F.col("blank")).alias("unreadable"),
        F.coalesce(F.max(F.when(F.col("kept"), F.col("volume"))), F.lit(0.0)).alias("volume"),
    )
    repeats = F.col("lines") - 1
    return records.groupBy("source_file").agg(
        F.sum("lines").alias("lines"),
        F.sum("dropped").alias("dropped_lines"),
        F.sum("blank").alias("blank_cells"),
        F.sum("unreadable").alias("unreadable_cells"),
        F.sum(repeats).alias("repeated_lines"),
        F.sum(repeats * F.col("volume")).alias("repeated_volume"),
    )


def maker_spellings(panel: DataFrame) -> DataFrame:
    """Maps every maker name to the spelling of the same name with the largest volume.

    Names are the same when they are equal in lower case and without any white space. Ties
    go to the spelling that comes first by code point. Each window holds the spellings of
    one name.
    """
    name = F.translate(F.lower(S.MAKER), WHITE_SPACE, "")
    volumes = panel.groupBy(S.MAKER).agg(F.sum(S.REGISTRATIONS).alias("volume")).withColumn("name", name)
    same = Window.partitionBy("name")
    largest = same.orderBy(F.desc("volume"), S.MAKER)
    return volumes.select(
        S.MAKER,
        F.first(S.MAKER).over(largest).alias("main_maker"),
        F.count("*").over(same).alias("spellings"),
        "volume",
        F.sum("volume").over(same).alias("name_volume"),
    )


def panel_reconciliation(precomputed: DataFrame, derived: DataFrame) -> DataFrame:
    """Compares two panels key by key: both sums, their difference and a ``status``.

    A key is maker, category, year and quarter; a null quarter is a value of its own. Rows
    with the same key are summed first. Both panels go through one aggregation, so there is
    no join, and null keys meet.
    """
    missing, volume = F.lit(None).cast("double"), F.col(S.REGISTRATIONS)
    rows = precomputed.select(*S.PANEL_KEYS, volume.alias("precomputed"), missing.alias("derived")).union(
        derived.select(*S.PANEL_KEYS, missing, volume)
    )
    sums = rows.groupBy(*S.PANEL_KEYS).agg(F.sum("precomputed").alias("precomputed"), F.sum("derived").alias("derived"))
    status = (
        F.when(F.col("derived").isNull(), "precomputed only")
        .when(F.col("precomputed").isNull(), "derived only")
        .when(same_number(F.col("precomputed"), F.col("derived")), "equal")
        .otherwise("different")
    )
    difference = F.col("precomputed") - F.col("derived")
    return sums.select("*", difference.alias("difference"), status.alias("status"))

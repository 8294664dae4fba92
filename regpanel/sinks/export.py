"""Exports of the filtered panel: CSV or JSON Lines part files plus metadata sidecars.

Rows are written in (year_quarter, vehicle_type, maker) order. The sort is a range
shuffle, so every part file holds one contiguous key range and the files, taken in
name order, continue the order. Sidecars go into ``_``-prefixed folders inside the
export folder, which Spark's readers skip when reading the data back.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regpanel import schema as S
from regpanel.operators.filters import CUSTOM_MAKERS_DEFAULT, TOP_MAKERS_DEFAULT, Selection
from regpanel.operators.views import VIEW_ID, view_selected_rows

# Export column order and names.
EXPORT_COLUMNS = (S.MAKER, S.VEHICLE_TYPE, S.YEAR, S.QUARTER, S.REGISTRATIONS, S.YEAR_QUARTER, S.LAST_QUARTER, S.GROWTH)
EXPORT_DDL = (
    "Maker string, vehicle_type string, year int, quarter int, registrations double, "
    "year_quarter string, registrations_last_quarter double, `QoQ_growth_%` double"
)
MANIFEST_DDL = (
    "export_date string, total_records bigint, total_registrations bigint, "
    "filters struct<vehicle_types: array<string>, years: array<int>, manufacturers_count: int>"
)
ROWS_PER_FILE = 1_000_000
METADATA_FOLDER = "_export_metadata"
MANIFEST_FOLDER = "_manifest"
EXPORT_TITLE = "# Vehicle Registration Analytics Export"


def export_order(df: DataFrame) -> DataFrame:
    """Panel rows sorted by quarter label, category and maker (code point order).

    A range-partitioned sort: partition i holds keys below partition i + 1, so files
    written from it continue the order in file-name order.
    """
    return df.orderBy(S.YEAR_QUARTER, S.VEHICLE_TYPE, S.MAKER)


def _export_frame(df: DataFrame) -> DataFrame:
    return export_order(df).select(*[F.col(c).alias(S.EXPORT_NAMES[c]) for c in EXPORT_COLUMNS])


def _as_panel(df: DataFrame) -> DataFrame:
    """Renames exported columns back to the panel's names, in panel order."""
    return df.select(*[F.col(f"`{S.EXPORT_NAMES[c]}`").alias(c) for c in S.PANEL_COLUMNS])


def plain_number(value: Column) -> Column:
    """A double as text without an exponent, such as ``12345678.0``, wherever that is exact."""
    text = value.cast("string")
    plain = value.try_cast("decimal(38,18)")
    spelled = F.regexp_replace(plain.cast("string"), r"(\.[0-9]+?)0+$", "$1")
    return F.when(text.contains("E") & (plain.cast("double") == value), spelled).otherwise(text)


def export_csv(df: DataFrame, path: str) -> None:
    """Writes the panel rows to a new folder as UTF-8 CSV with one header line per file.

    Nulls are empty fields; text with commas, quotes or line breaks is quoted; numbers have
    no exponent. A file holds at most ``ROWS_PER_FILE`` rows, since line breaks inside cells
    keep readers from splitting files.
    """
    rows = _export_frame(df)
    numbers = [name for name, kind in rows.dtypes if kind == "double"]
    (
        rows.withColumns({name: plain_number(F.col(f"`{name}`")) for name in numbers})
        .write.mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("maxRecordsPerFile", ROWS_PER_FILE)
        .csv(path)
    )


def read_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """Reads a CSV export back under the panel's column names."""
    raw = spark.read.schema(EXPORT_DDL).option("header", True).option("escape", '"').option("multiLine", True).csv(path)
    return _as_panel(raw)


def export_json(df: DataFrame, path: str) -> None:
    """Writes the panel rows to a new folder as JSON Lines with explicit nulls."""
    _export_frame(df).write.mode("errorifexists").option("ignoreNullFields", False).json(path)


def read_json_export(spark: SparkSession, path: str) -> DataFrame:
    """Reads a JSON Lines export back under the panel's column names."""
    return _as_panel(spark.read.schema(EXPORT_DDL).json(path))


def grouped_number(value: Column) -> Column:
    """A number with comma thousands separators and the fewest decimals (at least one)
    that show it exactly, such as ``1,234,567.0`` or ``12.25``."""
    out = F.format_number(value, 6)
    for d in range(5, 0, -1):
        out = F.when(F.round(value, d) == value, F.format_number(value, d)).otherwise(out)
    return out


def _selection_facts(panel: DataFrame, selection: Selection) -> DataFrame:
    """One row: the selected categories, years and number of makers.

    Where the selection leaves categories or year bounds open, those of the panel count.
    """
    makers = F.count_distinct(S.MAKER)
    if selection.maker_mode == "custom" and selection.makers:
        count = F.lit(len(selection.makers))
    elif selection.maker_mode == "all":
        count = makers
    else:
        count = F.least(F.lit(selection.maker_count()), makers)
    year, categories = F.col(S.YEAR), F.collect_set(S.VEHICLE_TYPE)
    if selection.vehicle_types is not None:
        categories = F.array(*map(F.lit, selection.vehicle_types)).cast("array<string>")
    chosen = F.lit(True)
    if selection.year_from is not None:
        chosen = chosen & (year >= selection.year_from)
    if selection.year_to is not None:
        chosen = chosen & (year <= selection.year_to)
    return panel.agg(
        F.array_sort(categories).alias("vehicle_types"),
        F.array_sort(F.collect_set(F.when(chosen, year))).alias("years"),
        F.coalesce(F.lit(selection.year_from).cast("int"), F.min(year)).alias("first_year"),
        F.coalesce(F.lit(selection.year_to).cast("int"), F.max(year)).alias("last_year"),
        count.cast("int").alias("manufacturers_count"),
    )


def _export_totals(df: DataFrame) -> DataFrame:
    return df.agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum(S.REGISTRATIONS), F.lit(0.0)).alias("volume"),
        F.min(S.YEAR).alias("first_year"),
        F.max(S.YEAR).alias("last_year"),
        F.min(S.YEAR_QUARTER).alias("first_quarter"),
        F.max(S.YEAR_QUARTER).alias("last_quarter"),
        F.array_join(F.array_sort(F.collect_set(S.VEHICLE_TYPE)), ", ").alias("categories"),
        F.count_distinct(S.MAKER).alias("makers"),
    )


def _struct_of(df: DataFrame) -> Column:
    return df.select(F.struct(*df.columns)).scalar()


def metadata_lines(df: DataFrame, panel: DataFrame, selection: Selection, as_of: datetime) -> DataFrame:
    """The ``#`` lines describing an export: title, time, selection, record count and volume."""
    spark = df.sparkSession
    sel = _struct_of(_selection_facts(panel, selection))
    tot = _struct_of(_export_totals(df))
    stamp = as_of.strftime("%Y-%m-%d %H:%M:%S")
    texts = [
        F.lit(EXPORT_TITLE),
        F.lit(f"# Generated: {stamp}"),
        F.lit("# Filters Applied:"),
        F.concat(F.lit("# - Vehicle Types: "), F.array_join(sel["vehicle_types"], ", ")),
        F.concat(F.lit("# - Years: "), sel["first_year"].cast("string"), F.lit(" to "), sel["last_year"].cast("string")),
        F.concat(F.lit("# - Manufacturers: "), sel["manufacturers_count"].cast("string"), F.lit(" selected")),
        F.concat(F.lit("# - Total Records: "), F.format_number(tot["records"], 0)),
        F.concat(F.lit("# - Total Registrations: "), grouped_number(tot["volume"])),
        F.lit("#"),
    ]
    lines = F.array(*[F.struct(F.lit(i + 1).alias("line_no"), t.alias("text")) for i, t in enumerate(texts)])
    return spark.range(1).select(F.inline(lines))


def export_csv_with_metadata(df: DataFrame, panel: DataFrame, path: str, selection: Selection, as_of: datetime) -> DataFrame:
    """CSV export plus a text sidecar of ``#`` lines; returns the sidecar lines read back."""
    export_csv(df, path)
    lines = metadata_lines(df, panel, selection, as_of)
    side = f"{path.rstrip('/')}/{METADATA_FOLDER}"
    lines.orderBy("line_no").coalesce(1).select("text").write.mode("errorifexists").text(side)
    back = df.sparkSession.read.text(side)
    # One small file: number its lines in file order.
    return back.select(F.col("value").alias("text")).withColumn(
        "line_no", F.row_number().over(Window.orderBy(F.monotonically_increasing_id())).cast("int")
    ).select("line_no", "text")


def manifest(df: DataFrame, panel: DataFrame, selection: Selection, as_of: datetime) -> DataFrame:
    """The one-row JSON manifest: export date, record count, integer volume and selection."""
    sel = _struct_of(_selection_facts(panel, selection))
    stamp = as_of.replace(tzinfo=None).isoformat()
    return df.agg(
        F.lit(stamp).alias("export_date"),
        F.count(F.lit(1)).alias("total_records"),
        F.coalesce(F.sum(S.REGISTRATIONS), F.lit(0.0)).cast("bigint").alias("total_registrations"),
    ).select(
        "export_date",
        "total_records",
        "total_registrations",
        F.struct(
            sel["vehicle_types"].alias("vehicle_types"),
            sel["years"].alias("years"),
            sel["manufacturers_count"].alias("manufacturers_count"),
        ).alias("filters"),
    )


def export_json_with_manifest(
    df: DataFrame, panel: DataFrame, path: str, selection: Selection, as_of: datetime
) -> DataFrame:
    """JSON Lines export plus a one-object manifest file; returns the manifest read back."""
    export_json(df, path)
    side = f"{path.rstrip('/')}/{MANIFEST_FOLDER}"
    manifest(df, panel, selection, as_of).coalesce(1).write.mode("errorifexists").json(side)
    return df.sparkSession.read.schema(MANIFEST_DDL).json(side)


def export_summary(df: DataFrame, panel: DataFrame, selection: Selection, as_of: datetime) -> DataFrame:
    """Metric/value table summarising an export of ``df`` (all values as text)."""
    spark = df.sparkSession
    sel = _struct_of(_selection_facts(panel, selection))
    tot = _struct_of(_export_totals(df))
    pairs = [
        ("Total Records", tot["records"].cast("string")),
        ("Total Registrations", grouped_number(tot["volume"])),
        ("Date Range", F.concat(tot["first_year"].cast("string"), F.lit(" - "), tot["last_year"].cast("string"))),
        ("Vehicle Types", F.array_join(sel["vehicle_types"], ", ")),
        ("Manufacturers", F.concat(sel["manufacturers_count"].cast("string"), F.lit(" selected"))),
        ("Export Date", F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S"))),
        ("First Quarter", tot["first_quarter"]),
        ("Last Quarter", tot["last_quarter"]),
        ("Categories Present", tot["categories"]),
        ("Manufacturers Present", tot["makers"].cast("string")),
    ]
    rows = F.array(*[F.struct(F.lit(m).alias("metric"), v.alias("value")) for m, v in pairs])
    return spark.range(1).select(F.inline(rows))


def view_manifests(selected: DataFrame, panel: DataFrame, views: DataFrame, as_of: datetime) -> DataFrame:
    """One manifest per saved view: export date, record count, integer volume and the view's selection.

    ``selected`` are the views' panel rows with ``view_id``. Where a view leaves categories or
    years open, those of the panel count; a view that selects nothing has counts of 0.
    """
    totals = selected.groupBy(VIEW_ID).agg(F.count("*").alias("records"), F.sum(S.REGISTRATIONS).alias("volume"))
    facts = panel.agg(
        F.array_sort(F.collect_set(S.VEHICLE_TYPE)).alias("categories"),
        F.array_sort(F.collect_set(S.YEAR)).alias("years"),
        F.count_distinct(S.MAKER).alias("makers"),
    )
    whole = F.col("whole")
    low, high, mode = F.col("year_from"), F.col("year_to"), F.col("maker_mode")
    years = F.filter(
        whole["years"], lambda year: (low.isNull() | (year >= low)) & (high.isNull() | (year <= high))
    )
    makers = (
        F.when(mode == "all", whole["makers"])
        .when(mode == "top15", F.least(F.lit(TOP_MAKERS_DEFAULT), whole["makers"]))
        .when(F.size("makers") > 0, F.size(F.array_distinct(F.array_compact("makers"))))
        .otherwise(F.least(F.lit(CUSTOM_MAKERS_DEFAULT), whole["makers"]))
    )
    return views.join(totals, VIEW_ID, "left").withColumn("whole", _struct_of(facts)).select(
        VIEW_ID,
        F.lit(as_of.replace(tzinfo=None).isoformat()).alias("export_date"),
        F.coalesce("records", F.lit(0)).alias("total_records"),
        F.coalesce("volume", F.lit(0.0)).cast("bigint").alias("total_registrations"),
        F.struct(
            F.coalesce("vehicle_types", whole["categories"]).alias("vehicle_types"),
            years.alias("years"),
            makers.cast("int").alias("manufacturers_count"),
        ).alias("filters"),
    )


def export_views_json(panel: DataFrame, views: DataFrame, path: str, as_of: datetime) -> DataFrame:
    """JSON Lines export of every saved view with its manifest; returns the manifests read back.

    A view's rows are in ``data/view_id=<id>`` (no folder when it selects nothing) and its
    manifest is in ``manifests/view_id=<id>``. All views are written by one range-sorted
    job, so a view with many rows spreads over several files.
    """
    selected = view_selected_rows(panel, views)
    ordered = selected.orderBy(VIEW_ID, S.YEAR_QUARTER, S.VEHICLE_TYPE, S.MAKER)
    rows = ordered.select(VIEW_ID, *[F.col(c).alias(S.EXPORT_NAMES[c]) for c in EXPORT_COLUMNS])
    rows.write.mode("errorifexists").partitionBy(VIEW_ID).option("ignoreNullFields", False).json(f"{path}/data")
    side = f"{path}/manifests"
    manifests = view_manifests(selected, panel, views, as_of).repartition(VIEW_ID)
    manifests.write.mode("errorifexists").partitionBy(VIEW_ID).json(side)
    back = panel.sparkSession.read.schema(f"{MANIFEST_DDL}, {VIEW_ID} bigint").json(side)
    return back.select(VIEW_ID, *manifests.columns[1:])

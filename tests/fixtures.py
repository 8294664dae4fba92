"""Hand-made inputs with known results. All names and counts are made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# A wide export with a padded header, a subset of months, an extra column, dirty numbers,
# a zero quarter, a blank quarter, a missing year in a series, a duplicate key and a null key.
WIDE_DIRTY_HEADER = [" Maker ", "vehicle_type", "year", "JAN", "FEB", "MAR", "APR", "JUL", "OCT", "TOTAL"]
WIDE_DIRTY_ROWS = [
    ["ALPHA", "2W", "2022", "1,000", "500", "500", "3,000", "0", "1,200", "6200"],
    ["ALPHA", "2W", "2023", "600", "600", "600", "900", "900", "", "3600"],
    ["BETA", "4W", "2021", "10", "10", "10", "60", "30", "30", "150"],
    ["BETA", "4W", "2023", "'45'", "-", "n/a", "1 80", "90", "90", "405"],
    ["GAMMA", "2W", "2023", "100", "0", "0", "100", "150", "300", "650"],
    ["GAMMA", "2W", "2023", "0", "50", "50", "0", "0", "0", "100"],
    [None, "2W", "2023", "9", "9", "9", "9", "9", "9", "54"],
]

# Expected panel: (maker, type, year) -> registrations and growth for quarters 1-4.
WIDE_DIRTY_PANEL = {
    ("ALPHA", "2W", 2022): ([2000, 3000, 0, 1200], [None, 50, -100, None]),
    ("ALPHA", "2W", 2023): ([1800, 900, 900, 0], [50, -50, 0, -100]),
    ("BETA", "4W", 2021): ([30, 60, 30, 30], [None, 100, -50, 0]),
    ("BETA", "4W", 2023): ([45, 180, 90, 90], [50, 300, -50, 0]),
    ("GAMMA", "2W", 2023): ([200, 100, 150, 300], [None, -50, 50, 100]),
}

# A precomputed quarterly export as text: padded keys, a float year, a thousands
# separator (not accepted on this path), an unknown year, a word as growth, a null maker.
QUARTERLY_DIRTY_HEADER = [
    "Maker", " vehicle_type ", "year", "quarter", "registrations", "year_quarter", "registrations_last_quarter", "QoQ_growth_%",
]
QUARTERLY_DIRTY_ROWS = [
    [" ALPHA ", "2W", "2023", "1", "100", "2023-Q1", "", ""],
    ["ALPHA", "2W", "2023.0", "2", "150", "2023-Q2", "100", "50"],
    ["ALPHA", "2W", "2023", "3", "1,200", "2023-Q3", "150", "700"],
    ["BETA", "4W", "unknown", "1", "10", "2023-Q1", "", ""],
    ["BETA", "4W", "2023", "2", "-5", "2023-Q2", "10", "oops"],
    [None, "4W", "2023", "1", "7", "2023-Q1", "", ""],
]


def text_frame(spark: SparkSession, header: list[str], rows: list[list[str | None]]) -> DataFrame:
    """A DataFrame of text columns, as a CSV export would be read."""
    from pyspark.sql.types import StringType, StructField, StructType

    schema = StructType([StructField(h, StringType(), True) for h in header])
    return spark.createDataFrame(rows, schema)


def panel_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """A panel from (maker, vehicle_type, year, quarter, registrations, growth) tuples."""
    from regpanel import schema as S

    full = [
        (m, t, y, q, f"{y}-Q{q}", float(r), None, None if g is None else float(g)) for (m, t, y, q, r, g) in rows
    ]
    return spark.createDataFrame(full, S.PANEL_DDL)

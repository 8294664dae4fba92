"""Reading exported tables as Parquet or as all-text CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Tokens that spreadsheet and CSV exports use for a missing value. In a CSV source a key
# cell holding exactly one of them is treated as missing.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def table_path(root: str, name: str) -> str:
    """Location of the Parquet table ``name`` under the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads the Parquet table ``name`` stored under ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_export(spark: SparkSession, path: str, fmt: str = "parquet", multi_line: bool = True) -> DataFrame:
    """Reads one export in ``parquet`` or ``csv`` form.

    CSV files are read with a header line and every column as text: the cleanup
    operators parse numbers themselves, so nothing is inferred. As spreadsheet tools
    do, a CSV cell holding exactly a missing-value token becomes null. Quoted cells may
    hold line breaks, so one task reads a whole CSV file; ``multi_line=False`` splits large
    files whose cells are known to hold none.
    """
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        raw = (
            spark.read.option("header", True)
            .option("inferSchema", False)
            .option("escape", '"')
            .option("multiLine", multi_line)
            .csv(path)
        )
        return null_missing_tokens(raw, list(raw.columns))
    raise ValueError(f"unsupported export format {fmt!r}; use 'parquet' or 'csv'")


def null_missing_tokens(df: DataFrame, columns: list[str]) -> DataFrame:
    """Turns cells holding exactly a missing-value token into nulls in ``columns``."""
    tokens = list(MISSING_TOKENS)
    return df.select(
        *[
            F.when(F.col(f"`{c}`").isin(tokens), F.lit(None).cast("string")).otherwise(F.col(f"`{c}`")).alias(c)
            if c in columns
            else F.col(f"`{c}`")
            for c in df.columns
        ]
    )


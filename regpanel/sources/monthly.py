"""Monthly metrics export: only the date column has a known meaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regpanel.functions import lenient_timestamp_ntz


def load_monthly_metrics(raw: DataFrame, date_column: str = "date") -> DataFrame:
    """Parses the date column leniently and passes every other column through unchanged.

    Every line is kept; a date that is not ``YYYY-MM-DD`` (optionally with
    `` HH:MM:SS``) becomes null.
    """
    if date_column not in raw.columns:
        return raw
    return raw.select(
        *[
            lenient_timestamp_ntz(F.col(f"`{c}`")).alias(c) if c == date_column else F.col(f"`{c}`")
            for c in raw.columns
        ]
    )

"""Volume by region from the wide export, which carries the reporting office's region."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regpanel import schema as S
from regpanel.functions import trim_unicode
from regpanel.operators.ingest import clean_wide_lines, find_column, trim_headers


def region_category_volume(wide: DataFrame) -> DataFrame:
    """Per region (trimmed ``state``; null or blank regions form one null group) and
    vehicle category: the parsed volume of all kept lines and the number of lines.

    Lines are kept and cells parsed exactly as for the quarterly panel; repeated lines
    count each time. Lines are pre-aggregated per map task before the shuffle, so a busy
    region does not skew it.
    """
    wide = trim_headers(wide)
    state = find_column(wide, "state")
    lines, months = clean_wide_lines(wide.withColumnRenamed(state, "_region"), keep=("_region",))
    volume = sum((F.col(S.MONTHS[m - 1]) for m, _ in months), F.lit(0.0))
    region = trim_unicode("_region")
    tagged = lines.select(F.when(F.length(region) > 0, region).alias("region"), S.VEHICLE_TYPE, volume.alias("_v"))
    return tagged.groupBy("region", S.VEHICLE_TYPE).agg(
        F.sum("_v").alias("volume"), F.count(F.lit(1)).alias("lines")
    )

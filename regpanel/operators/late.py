"""How lines that arrive after their year was closed change growth that was already reported."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regpanel import schema as S
from regpanel.operators.ingest import clean_wide_lines, growth_pct
from regpanel.operators.quality import same_number
from regpanel.storage import materialize


def _is_late(closing_months: int) -> Column:
    """True when the export came ``closing_months`` or more after the end of the line's year (UTC)."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("exported_at") / 86_400).cast("int"))
    month = F.year(day) * F.lit(12).cast("long") + F.month(day) - 1
    return month >= (F.col(S.YEAR).cast("long") + 1) * 12 + closing_months


def export_files(wide: DataFrame) -> DataFrame:
    """Per export file its number of ``lines`` and the earliest ``exported_at``."""
    return wide.groupBy("source_file").agg(F.count("*").alias("lines"), F.min("exported_at").alias("arrived"))


def late_growth_changes(wide: DataFrame, closing_months: int = 3) -> DataFrame:
    """The reported growth values that each file's late lines changed, old and new.

    Files follow each other by earliest ``exported_at``, then name. The old value is the
    growth over all lines of earlier files, the new one that after adding only this file's
    late lines. Rows that the earlier files lack do not count as changed.

    Lines are summed per file and quarter first. Late lines for a year can change the growth of
    its own quarters and of the next one that exists. So only that year and its neighbours among
    the years reported before are looked at, where running sums over the files give the quarters
    before and after the file. No panel is ever built per file.
    """
    lines, months = clean_wide_lines(wide, keep=("source_file", "exported_at"))
    by_quarter: dict[int, list[Column]] = {}
    for month, _ in months:
        by_quarter.setdefault((month + 2) // 3, []).append(F.col(S.MONTHS[month - 1]))
    sums = {quarter: reduce(operator.add, cells) for quarter, cells in by_quarter.items()}
    late = _is_late(closing_months)
    parts = lines.groupBy("source_file", S.MAKER, S.VEHICLE_TYPE, S.YEAR).agg(
        *[F.sum(total).alias(f"q{quarter}") for quarter, total in sums.items()],
        *[F.sum(F.when(late, total)).alias(f"late{quarter}") for quarter, total in sums.items()],
    )
    parts = materialize(parts, "file-sums")  # read several times below; each would parse all lines again
    quarters = [
        F.struct(F.lit(q).alias(S.QUARTER), F.col(f"q{q}").alias("added"), F.col(f"late{q}").alias("late")) for q in sums
    ]
    parts = parts.select("source_file", *S.SERIES_KEYS, S.YEAR, F.inline(F.array(*quarters)))

    series = list(S.SERIES_KEYS)
    arrivals = export_files(wide).select("source_file", "arrived")
    file = F.struct("arrived", "source_file").alias("file")
    years = parts.join(arrivals, "source_file").groupBy(*series, S.YEAR).agg(F.min(file).alias("first"))
    years = years.groupBy(*series).agg(F.collect_list(F.struct(S.YEAR, "first")).alias("years"))
    changing = parts.where("late IS NOT NULL").select("source_file", *series, S.YEAR).distinct()
    changing = changing.join(arrivals, "source_file").withColumn("file", file).join(years, series)
    known = "transform(filter(years, y -> y.first < file AND y.year {} year), y -> y.year)"
    near = F.array(F.col(S.YEAR), F.array_max(F.expr(known.format("<"))), F.array_min(F.expr(known.format(">"))))
    changing = changing.select("source_file", *series, F.explode(F.array_compact(near)).alias(S.YEAR)).distinct()
    asked = changing.join(parts.select(*S.PANEL_KEYS).distinct(), [*series, S.YEAR])
    asked = asked.withColumns({"added": F.lit(None).cast("double"), "late": F.lit(None).cast("double"), "asked": F.lit(True)})
    states = parts.withColumn("asked", F.lit(False)).unionByName(asked)
    states = states.groupBy("source_file", *S.PANEL_KEYS).agg(
        F.sum("added").alias("added"), F.sum("late").alias("late"), F.max("asked").alias("asked")
    )
    states = states.join(arrivals, "source_file")

    earlier = Window.partitionBy(*S.PANEL_KEYS).orderBy("arrived", "source_file")
    states = states.withColumn("old", F.sum("added").over(earlier.rowsBetween(Window.unboundedPreceding, -1)))
    new = F.when(F.col("late").isNull(), F.col("old")).otherwise(F.coalesce("old", F.lit(0.0)) + F.col("late"))
    states = states.where("asked").withColumn("new", new)

    before = Window.partitionBy("source_file", *series).orderBy(S.YEAR, S.QUARTER)
    before = before.rowsBetween(Window.unboundedPreceding, -1)
    growth = lambda value: growth_pct(F.col(value), F.last(value, ignorenulls=True).over(before))
    values = states.withColumns({"old_growth": growth("old"), "new_growth": growth("new")})
    old, new = F.col("old_growth"), F.col("new_growth")
    same = F.coalesce(same_number(old, new), old.isNull() & new.isNull())
    return values.where(F.col("old").isNotNull() & ~same).select("source_file", *S.PANEL_KEYS, "old_growth", "new_growth")


def late_export_report(wide: DataFrame, changes: DataFrame, closing_months: int = 3) -> DataFrame:
    """Per export file its lines, its late lines and the growth values in ``changes`` that they changed."""
    lines, _ = clean_wide_lines(wide, keep=("source_file", "exported_at"))
    late = lines.where(_is_late(closing_months)).groupBy("source_file").agg(F.count("*").alias("late_lines"))
    changed = changes.groupBy("source_file").agg(F.count("*").alias("growth_changed"))
    joined = export_files(wide).join(late, "source_file", "left").join(changed, "source_file", "left")
    return joined.select("source_file", "lines", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("late_lines", "growth_changed")])

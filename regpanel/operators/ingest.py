"""Cleaning and reshaping: wide monthly exports and text panels to the quarterly panel.

The wide export carries one line per office, maker, category and year with one text
column per month. Lines for the same maker, category and year are summed. Months are
folded into quarters inside each line before the first shuffle, and the lines are then
pre-aggregated per (maker, category, year) with four quarter sums, so the shuffle moves
one narrow row per group and partition instead of twelve cells per line.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regpanel import schema as S
from regpanel.functions import is_present, lenient_double, lenient_integral, month_counts, trim_unicode


def trim_headers(df: DataFrame) -> DataFrame:
    """Strips white space from column names; case is kept."""
    stripped = [c.strip() for c in df.columns]
    if stripped == list(df.columns):
        return df
    return df.toDF(*stripped)


def find_column(df: DataFrame, name: str, required: bool = True) -> str | None:
    """The actual name of column ``name`` in ``df``, matched case-insensitively."""
    for c in df.columns:
        if c.lower() == name.lower():
            return c
    if required:
        raise ValueError(f"input has no column {name!r}; columns are {df.columns}")
    return None


def month_columns(df: DataFrame) -> list[tuple[int, str]]:
    """(month number, column name) for every month column jan..dec present in ``df``."""
    found = []
    for c in df.columns:
        key = c.strip().lower()
        if key in S.MONTHS:
            found.append((S.MONTHS.index(key) + 1, c))
    return sorted(found)


def require_month_columns(columns: list[str]) -> None:
    """Raises ``ValueError`` unless some column is a month jan..dec (any case, padding ignored)."""
    if not any(c.strip().lower() in S.MONTHS for c in columns):
        raise ValueError("the wide table has no month column; expected some of " + ", ".join(S.MONTHS))


def _ref(name: str) -> Column:
    return F.col(f"`{name}`")


def clean_wide_lines(wide: DataFrame, keep: tuple[str, ...] = ()) -> tuple[DataFrame, list[tuple[int, str]]]:
    """Trims and validates the keys of wide lines and parses their month cells.

    Returns the kept lines (maker, vehicle_type, year, one double per month named by the
    lower-case month, and the ``keep`` columns) and the months present. Lines without a
    maker or category, or whose year is not an integral number, are dropped.
    """
    wide = trim_headers(wide)
    require_month_columns(wide.columns)
    months = month_columns(wide)
    maker = find_column(wide, "maker")
    vtype = find_column(wide, "vehicle_type")
    year = find_column(wide, "year")
    parsed = F.struct(
        trim_unicode(_ref(maker)).alias(S.MAKER),
        trim_unicode(_ref(vtype)).alias(S.VEHICLE_TYPE),
        lenient_integral(trim_unicode(_ref(year))).alias(S.YEAR),
        month_counts([_ref(c) for _, c in months]).alias("_counts"),
    )
    # As one generated row, so that each line is parsed once: a filter on plain columns would parse the keys again.
    lines = wide.select(*[_ref(find_column(wide, k)).alias(k) for k in keep], F.inline(F.array(parsed)))
    lines = lines.where(is_present(S.MAKER) & is_present(S.VEHICLE_TYPE) & F.col(S.YEAR).isNotNull())
    counts = [F.col("_counts")[i].alias(S.MONTHS[m - 1]) for i, (m, _) in enumerate(months)]
    return lines.select(*keep, S.MAKER, S.VEHICLE_TYPE, S.YEAR, *counts), months


def period_label(year: Column | str, quarter: Column | str) -> Column:
    """The quarter label ``YYYY-Qn``."""
    y = F.col(year) if isinstance(year, str) else year
    q = F.col(quarter) if isinstance(quarter, str) else quarter
    return F.concat(y.cast("string"), F.lit("-Q"), q.cast("string"))


def growth_pct(value: Column, last: Column) -> Column:
    """Growth of ``value`` over ``last`` in percent, null unless ``last`` is positive."""
    return F.when(last > 0, (value - last) / last * F.lit(100.0))


def with_qoq_growth(panel: DataFrame) -> DataFrame:
    """Adds the previous row's registrations of the same series and the growth over it.

    "Previous" is the previous existing quarter of the series, so growth spans gaps.
    Growth is null when there is no previous row or its registrations are not positive.
    The window holds one series (at most four rows a year), so it cannot skew.
    """
    w = Window.partitionBy(S.MAKER, S.VEHICLE_TYPE).orderBy(S.YEAR, S.QUARTER)
    last = F.lag(S.REGISTRATIONS).over(w)
    panel = panel.withColumn(S.LAST_QUARTER, last)
    return panel.withColumn(S.GROWTH, growth_pct(F.col(S.REGISTRATIONS), F.col(S.LAST_QUARTER)))


def rebuild_series(totals: DataFrame) -> DataFrame:
    """The panel (labels and growth) from quarter totals keyed by maker, vehicle_type,
    year and quarter.

    When ``totals`` is already partitioned by series (as after
    ``repartition("maker", "vehicle_type")``), the growth window adds no shuffle.
    """
    labelled = totals.withColumn(S.YEAR_QUARTER, period_label(S.YEAR, S.QUARTER))
    return with_qoq_growth(labelled).select(*S.PANEL_COLUMNS)


def quarterly_sums(wide: DataFrame) -> DataFrame:
    """Registrations per maker, vehicle_type, year and quarter, summed over all lines.

    Quarters with no month column in the input have no row; a quarter whose cells are
    all blank has registrations 0.
    """
    lines, months = clean_wide_lines(wide)
    by_quarter: dict[int, list[str]] = {}
    for m, _ in months:
        by_quarter.setdefault((m - 1) // 3 + 1, []).append(S.MONTHS[m - 1])
    quarter_sums = {q: reduce(operator.add, [F.col(m) for m in cols]) for q, cols in by_quarter.items()}
    yearly = lines.groupBy(S.MAKER, S.VEHICLE_TYPE, S.YEAR).agg(
        *[F.sum(expr).alias(f"q{q}") for q, expr in sorted(quarter_sums.items())]
    )
    return yearly.select(
        S.MAKER,
        S.VEHICLE_TYPE,
        S.YEAR,
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(q).alias(S.QUARTER), F.col(f"q{q}").alias(S.REGISTRATIONS))
                    for q in sorted(quarter_sums)
                ]
            )
        ),
    )


def line_quarters(wide: DataFrame) -> DataFrame:
    """One row per kept wide line and quarter present: maker, vehicle_type, year, quarter,
    registrations (the line's parsed cells of that quarter), before any aggregation.

    For sums by other keys than the panel's; works on batch and streaming frames alike.
    """
    lines, months = clean_wide_lines(wide)
    by_quarter: dict[int, list[str]] = {}
    for m, _ in months:
        by_quarter.setdefault((m - 1) // 3 + 1, []).append(S.MONTHS[m - 1])
    cells = F.array(
        *[
            F.struct(F.lit(q).alias(S.QUARTER), reduce(operator.add, [F.col(m) for m in cols]).alias(S.REGISTRATIONS))
            for q, cols in sorted(by_quarter.items())
        ]
    )
    return lines.select(S.MAKER, S.VEHICLE_TYPE, S.YEAR, F.inline(cells))


def wide_to_quarterly(wide: DataFrame) -> DataFrame:
    """The quarterly panel from the wide monthly export, with quarter-over-quarter growth.

    Columns: maker, vehicle_type, year, quarter, year_quarter, registrations,
    registrations_last_quarter, qoq_growth_pct; one row per maker, category, year and
    quarter. Every line counts, repeated lines included.
    """
    sums = quarterly_sums(wide).withColumn(S.YEAR_QUARTER, period_label(S.YEAR, S.QUARTER))
    return with_qoq_growth(sums).select(*S.PANEL_COLUMNS)


def monthly_long(wide: DataFrame) -> DataFrame:
    """Long form of the wide export: one parsed count per kept line and month.

    Columns: record_id (when the input has one), maker, vehicle_type, year, month (upper
    case), quarter, registrations. Summing by maker, category, year and quarter gives
    the panel's registrations.
    """
    has_id = find_column(trim_headers(wide), "record_id", required=False) is not None
    keep = ("record_id",) if has_id else ()
    lines, months = clean_wide_lines(wide, keep=keep)
    cells = F.array(
        *[
            F.struct(
                F.lit(S.MONTHS[m - 1].upper()).alias("month"),
                F.lit((m - 1) // 3 + 1).alias(S.QUARTER),
                F.col(S.MONTHS[m - 1]).alias(S.REGISTRATIONS),
            )
            for m, _ in months
        ]
    )
    return lines.select(*keep, S.MAKER, S.VEHICLE_TYPE, S.YEAR, F.inline(cells))


# Columns of a precomputed panel parsed as numbers, and whether they are integers.
_QUARTERLY_NUMBERS = {
    S.YEAR: True,
    S.QUARTER: True,
    S.REGISTRATIONS: False,
    S.LAST_QUARTER: False,
    S.GROWTH: False,
}
# Names that precomputed exports use for panel columns.
_QUARTERLY_ALIASES = {S.GROWTH: ("qoq_growth_pct", "QoQ_growth_%"), S.MAKER: ("maker", "Maker")}


def clean_quarterly(raw: DataFrame) -> DataFrame:
    """Cleans a precomputed quarterly panel exported as text.

    Keys are trimmed, numbers parsed leniently (anything but a plain decimal number is
    null; year and quarter must be integral), and rows without maker, category, year or
    registrations are dropped. Nothing is deduplicated and growth values are kept as
    given. Columns not part of the panel pass through after it.
    """
    raw = trim_headers(raw)
    names: dict[str, str | None] = {}
    for col in (S.MAKER, S.VEHICLE_TYPE, S.YEAR, S.QUARTER, S.YEAR_QUARTER, S.REGISTRATIONS, S.LAST_QUARTER, S.GROWTH):
        found = None
        for alias in _QUARTERLY_ALIASES.get(col, (col,)):
            found = found or find_column(raw, alias, required=False)
        names[col] = found
    for col in (S.MAKER, S.VEHICLE_TYPE, S.YEAR, S.REGISTRATIONS):
        if names[col] is None:
            raise ValueError(f"the quarterly panel has no column {col!r}")

    def text(col: str) -> Column:
        src = names[col]
        return trim_unicode(_ref(src)) if src else F.lit(None).cast("string")

    def number(col: str) -> Column:
        src = names[col]
        if src is None:
            return F.lit(None).cast("int" if _QUARTERLY_NUMBERS[col] else "double")
        value = trim_unicode(_ref(src))
        return lenient_integral(value) if _QUARTERLY_NUMBERS[col] else lenient_double(value)

    used = {v for v in names.values() if v}
    line_no = find_column(raw, "line_no", required=False)
    extras = [c for c in raw.columns if c not in used and c != line_no]
    out = raw.select(
        *([_ref(line_no).alias("line_no")] if line_no else []),
        text(S.MAKER).alias(S.MAKER),
        text(S.VEHICLE_TYPE).alias(S.VEHICLE_TYPE),
        number(S.YEAR).alias(S.YEAR),
        number(S.QUARTER).alias(S.QUARTER),
        text(S.YEAR_QUARTER).alias(S.YEAR_QUARTER),
        number(S.REGISTRATIONS).alias(S.REGISTRATIONS),
        number(S.LAST_QUARTER).alias(S.LAST_QUARTER),
        number(S.GROWTH).alias(S.GROWTH),
        *[_ref(c) for c in extras],
    )
    return out.where(
        is_present(S.MAKER) & is_present(S.VEHICLE_TYPE) & F.col(S.YEAR).isNotNull() & F.col(S.REGISTRATIONS).isNotNull()
    )

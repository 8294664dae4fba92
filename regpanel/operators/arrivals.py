"""The wide export by time of arrival and region: what was known when, what is still to come, who moved growth.

All functions here but :func:`line_totals` start from its result, in which every kept line is
parsed already. Jobs store it once per version of the export.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regpanel import schema as S
from regpanel.functions import bare_cell, lenient_double, lenient_integral, trim_unicode
from regpanel.operators.ingest import growth_pct, month_columns, period_label, require_month_columns, trim_headers
from regpanel.operators.quality import drop_reason, same_number

STATE, ARRIVED, LINES = "state", "exported_at", "lines"
SERIES = list(S.SERIES_KEYS)


def line_totals(wide: DataFrame) -> DataFrame:
    """The kept lines of the wide export, summed per export time, region, maker, category and year.

    ``lines`` counts them. Every quarter with a month column has its sum (``q1`` to ``q4``) and
    whether a line reports it (``r1`` to ``r4``): with a plain number of 0 or more in one of its
    cells. Names are trimmed; a blank region is null.
    """
    wide = trim_headers(wide)
    require_month_columns(wide.columns)
    by_quarter: dict[int, list[Column]] = {}
    for month, name in month_columns(wide):
        by_quarter.setdefault((month + 2) // 3, []).append(lenient_double(bare_cell(f"`{name}`")))
    lines = wide.where(drop_reason() == "").select(
        ARRIVED,
        F.nullif(trim_unicode(STATE), F.lit("")).alias(STATE),
        *[trim_unicode(name).alias(name) for name in SERIES],
        lenient_integral(trim_unicode(S.YEAR)).alias(S.YEAR),
        *[F.array(*cells).alias(f"q{quarter}") for quarter, cells in sorted(by_quarter.items())],
    )
    total = lambda cells: F.aggregate(cells, F.lit(0.0), lambda sum_, n: sum_ + F.coalesce(n, F.lit(0.0)))
    return lines.groupBy(ARRIVED, STATE, *SERIES, S.YEAR).agg(
        F.count("*").alias(LINES),
        *[F.sum(total(f"q{q}")).alias(f"q{q}") for q in sorted(by_quarter)],
        *[F.bool_or(F.coalesce(F.exists(f"q{q}", lambda n: n >= 0), F.lit(False))).alias(f"r{q}") for q in sorted(by_quarter)],
    )


def quarters_of(lines: DataFrame) -> list[int]:
    """The quarters that ``lines`` has columns for."""
    return [q for q in range(1, 5) if {f"q{q}", f"r{q}"} & set(lines.columns)]


def by_quarter(lines: DataFrame, make: Callable[[int], dict[str, Column]], *keep: str) -> DataFrame:
    """One row per row of ``lines`` and quarter: the ``keep`` columns, ``quarter`` and what ``make`` gives for it."""
    rows = [
        F.struct(F.lit(q).alias(S.QUARTER), *[value.alias(name) for name, value in make(q).items()]) for q in quarters_of(lines)
    ]
    return lines.select(*keep, F.inline(F.array(*rows)))


def reported_quarters(lines: DataFrame, *by: str) -> DataFrame:
    """The (year, quarter) pairs that any line reports, per group of ``by``; at most four rows a year and group."""
    years = lines.groupBy(*by, S.YEAR).agg(*[F.bool_or(f"r{q}").alias(f"r{q}") for q in quarters_of(lines)])
    return by_quarter(years, lambda q: {"reported": F.col(f"r{q}")}, *by, S.YEAR).where("reported").drop("reported")


def _month_number(time: Column) -> Column:
    """Months since year 0 of a time in UTC."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86_400).cast("int"))
    return F.year(day) * F.lit(12).cast("long") + F.month(day) - 1


def latest_quarter_nowcast(lines: DataFrame, as_of: datetime | None = None, closing_months: int = 3) -> DataFrame:
    """How large the quarters of years still being reported will become, per category.

    Only lines exported by ``as_of`` count (default: all). A year is open until
    ``closing_months`` after its end. ``reported`` is the sum so far. ``expected`` is that sum
    divided by the share of the year's lines that have arrived. How many lines the year will have
    is last year's number, grown as that grew over the year before. Offices report in no fixed
    order, so the arrived lines are a fair sample; the time of year plays no part, and an early
    or a late season does no harm. Without an earlier year, nothing more is expected.
    """
    now = F.lit(as_of) if as_of else lines.agg(F.max(ARRIVED)).scalar()
    known = lines.where(F.col(ARRIVED) <= now).withColumn(S.YEAR, F.col(S.YEAR).cast("long"))
    later = F.inline(F.array(*[F.struct((F.col(S.YEAR) + ago).alias("of"), F.lit(ago).alias("ago")) for ago in range(3)]))
    sizes = known.groupBy(S.YEAR).agg(F.sum(LINES).alias(LINES)).select(LINES, later).groupBy("of")
    sizes = sizes.agg(*[F.sum(F.when(F.col("ago") == ago, F.col(LINES))).alias(f"n{ago}") for ago in range(3)])
    usual = F.col("n1") * F.coalesce(F.col("n1") / F.col("n2"), F.lit(1.0))
    arrived = F.coalesce(F.least(F.lit(1.0), F.col("n0") / usual), F.lit(1.0))
    sizes = sizes.where("n0 IS NOT NULL").select(F.col("of").alias(S.YEAR), arrived.alias("arrived"))

    is_open = _month_number(now) < (F.col(S.YEAR) + 1) * 12 + closing_months
    years = known.where(is_open).groupBy(S.VEHICLE_TYPE, S.YEAR).agg(
        *[F.sum(f"q{q}").alias(f"q{q}") for q in quarters_of(lines)],
        *[F.bool_or(f"r{q}").alias(f"r{q}") for q in quarters_of(lines)],
    )
    rows = by_quarter(years, lambda q: {"reported": F.col(f"q{q}"), "seen": F.col(f"r{q}")}, S.VEHICLE_TYPE, S.YEAR)
    expected = F.col("reported") / F.col("arrived")
    return rows.where("seen").join(sizes, S.YEAR).select(
        S.VEHICLE_TYPE, F.col(S.YEAR).cast("int").alias(S.YEAR), S.QUARTER, "reported", expected.alias("expected")
    )


def growth_drivers(lines: DataFrame) -> DataFrame:
    """Each quarter's change over the year before, split by maker, by category and by region.

    One row per quarter that lines report in its year and in the year before, ``dimension``
    (total, maker, vehicle_type, state) and ``name``; lines without a region share a row without
    a name. Within a dimension the changes add up to the total's change. ``contribution_pct`` is
    the change in percent of the total of the year before, null unless that is positive.

    Lines are summed per dimension and year where they are read, and every sum then counts once
    for its own year and once as the year before the next; there is no join of large tables.
    """
    quarters = quarters_of(lines)
    names = {"total": F.lit(None).cast("string"), **{name: F.col(name) for name in (S.MAKER, S.VEHICLE_TYPE, STATE)}}
    dimensions = F.inline(F.array(*[F.struct(F.lit(d).alias("dimension"), n.alias("name")) for d, n in names.items()]))
    keys = ["dimension", "name", S.YEAR]
    year = F.col(S.YEAR).cast("long").alias(S.YEAR)
    sums = lines.select(year, *[f"q{q}" for q in quarters], dimensions).groupBy(*keys)
    sums = sums.agg(*[F.sum(f"q{q}").alias(f"q{q}") for q in quarters])
    rows = by_quarter(sums, lambda q: {"v": F.col(f"q{q}")}, *keys)
    zero = F.lit(0.0)
    both = F.inline(F.array(
        F.struct(F.col(S.YEAR).alias("of"), F.col("v").alias("volume"), zero.alias("previous_volume")),
        F.struct((F.col(S.YEAR) + 1).alias("of"), zero.alias("volume"), F.col("v").alias("previous_volume")),
    ))
    rows = rows.select("dimension", "name", S.QUARTER, both).withColumnRenamed("of", S.YEAR)
    rows = rows.groupBy(S.YEAR, S.QUARTER, "dimension", "name").agg(
        F.sum("volume").alias("volume"), F.sum("previous_volume").alias("previous_volume")
    )
    seen = reported_quarters(lines).withColumn(S.YEAR, year)
    compared = seen.join(seen.withColumn(S.YEAR, F.col(S.YEAR) + 1), [S.YEAR, S.QUARTER], "left_semi")
    totals = rows.where("dimension = 'total'").select(S.YEAR, S.QUARTER, F.col("previous_volume").alias("base"))
    change = F.col("volume") - F.col("previous_volume")
    return rows.join(compared.join(totals, [S.YEAR, S.QUARTER]), [S.YEAR, S.QUARTER]).select(
        F.col(S.YEAR).cast("int").alias(S.YEAR),
        S.QUARTER,
        "dimension",
        "name",
        "volume",
        "previous_volume",
        change.alias("change"),
        F.when(F.col("base") > 0, change / F.col("base") * 100).alias("contribution_pct"),
    )


def panel_history(lines: DataFrame) -> DataFrame:
    """Every version of every panel row, with the time from which and up to which it held.

    The panel at a time is the one that the lines exported by then give. A version ends when the
    row's registrations, those of the quarter before it or its growth change; ``valid_to`` is
    null for versions that still hold. Lines with one export time arrive together.

    Running sums over the export times of a series and year give its quarters at every moment.
    Only a first quarter depends on another year: on the latest earlier one that has arrived. An
    arrival is therefore handed on to the next year that is known at that time, and the last one before
    a later year arrives to that year, instead of building a panel per export time.
    """
    quarters = quarters_of(lines)
    names = [f"q{q}" for q in quarters]
    key = [*SERIES, S.YEAR]
    arrivals = lines.groupBy(*key, ARRIVED).agg(*[F.sum(q).alias(q) for q in names])
    so_far = Window.partitionBy(*key).orderBy(ARRIVED).rowsBetween(Window.unboundedPreceding, 0)
    until = F.lead(ARRIVED).over(Window.partitionBy(*key).orderBy(ARRIVED))
    arrivals = arrivals.select(*key, ARRIVED, until.alias("until"), *[F.sum(q).over(so_far).alias(q) for q in names])

    years = arrivals.groupBy(*key).agg(F.min(ARRIVED).alias("first"))
    years = years.groupBy(*SERIES).agg(F.array_sort(F.collect_list(F.struct(S.YEAR, "first"))).alias("years"))
    # of the arrivals before a later year's own first one, only the last matters to it
    later = f"""filter(years, y -> y.year > year AND (until IS NULL OR until > y.first) AND NOT exists(
        years, z -> z.year > year AND z.year < y.year AND z.first <= greatest({ARRIVED}, y.first))).year"""
    handed_on = arrivals.join(years, SERIES).select(
        *SERIES, F.explode(F.expr(later)).alias("next"), ARRIVED, F.struct(S.YEAR, ARRIVED, F.col(names[-1]).alias("v")).alias("before")
    )
    handed_on = handed_on.withColumnRenamed("next", S.YEAR).withColumn("own", F.lit(None).cast("double"))
    own = arrivals.select(*key, ARRIVED, F.lit(None).cast(handed_on.schema["before"].dataType).alias("before"), F.col(names[0]).alias("own"))
    first = own.unionByName(handed_on).groupBy(*key, ARRIVED).agg(F.max("before").alias("before"), F.max("own").alias("own"))
    first = first.select(
        *key,
        F.lit(quarters[0]).alias(S.QUARTER),
        ARRIVED,
        F.last("own", ignorenulls=True).over(so_far).alias(S.REGISTRATIONS),
        F.max("before").over(so_far)["v"].alias(S.LAST_QUARTER),
    ).where(F.col(S.REGISTRATIONS).isNotNull())
    states = first
    if len(quarters) > 1:
        rest = [
            F.struct(F.lit(q).alias(S.QUARTER), F.col(f"q{q}").alias(S.REGISTRATIONS), F.col(f"q{last}").alias(S.LAST_QUARTER))
            for last, q in zip(quarters, quarters[1:])
        ]
        states = states.unionByName(arrivals.select(*key, ARRIVED, F.inline(F.array(*rest))))

    states = states.withColumn(S.GROWTH, growth_pct(F.col(S.REGISTRATIONS), F.col(S.LAST_QUARTER)))
    values = [S.REGISTRATIONS, S.LAST_QUARTER, S.GROWTH]
    in_time = Window.partitionBy(*key, S.QUARTER).orderBy(ARRIVED)
    states = states.withColumn("earlier", F.lag(F.struct(*values)).over(in_time))
    unchanged = F.col("earlier").isNotNull()
    for name in values:
        old, new = F.col("earlier")[name], F.col(name)
        unchanged &= F.coalesce(same_number(old, new), old.isNull() & new.isNull())
    return states.where(~unchanged).select(
        *key,
        S.QUARTER,
        period_label(S.YEAR, S.QUARTER).alias(S.YEAR_QUARTER),
        *values,
        F.col(ARRIVED).alias("valid_from"),
        F.lead(ARRIVED).over(in_time).alias("valid_to"),
    )


def panel_as_of(history: DataFrame, time: datetime) -> DataFrame:
    """The panel as it was at ``time``, from the versions of :func:`panel_history`."""
    at = F.lit(time)
    held = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.where(held).select(*S.PANEL_COLUMNS)

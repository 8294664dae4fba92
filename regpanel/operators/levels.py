"""Lasting level changes in the registrations of a maker and category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regpanel import schema as S


def growth_change_points(panel: DataFrame, reported: DataFrame, min_quarters: int = 4, penalty: float = 1.0) -> DataFrame:
    """The quarters in which a series moved to a lasting new level.

    A series is the panel rows of one maker and category, without quarters that are not in
    ``reported`` (``year``, ``quarter``). Cuts split it into runs of ``min_quarters`` rows or
    more. A split costs the squared deviations of ln(1 + registrations) from the mean of their
    run, plus ``penalty`` per cut; negative registrations count as 0. The cheapest split holds;
    of equally cheap ones that with fewer cuts, then with earlier ones. One row per cut: the
    quarter after it, and the mean registrations of the runs on both sides.

    The best split of every end of a series is built from those of shorter ends, with sums that
    make the cost of any run a single step. A series has four rows a year at most, so it is one
    array value, and series spread over all tasks. Every array that a later step reads many times
    is bound to a lambda's name, as Spark would otherwise compute it again for each reading.
    """
    if min_quarters < 1:
        raise ValueError("min_quarters must be at least 1")
    rows = panel.join(F.broadcast(reported), [S.YEAR, S.QUARTER], "left_semi")
    row = F.struct(S.YEAR, S.QUARTER, F.col(S.REGISTRATIONS).alias("v"))
    series = rows.groupBy(*S.SERIES_KEYS).agg(F.array_sort(F.collect_list(row)).alias("rows"))
    series = series.where(F.size("rows") >= 2 * min_quarters)
    # sums of y = ln(1 + registrations) and of its squares over the first k rows, for k from 0
    sums = """aggregate(rows, array(named_struct('s', 0D, 'ss', 0D)), (t, r) -> concat(t, transform(
        array(ln(1 + greatest(r.v, 0D))), y -> named_struct('s', element_at(t, -1).s + y, 'ss', element_at(t, -1).ss + y * y))))"""
    # best split of the rows from i on, for i from the last possible start down to 0: its cost and its cuts.
    # The next cut is the one of least cost without rounding noise, then of fewest cuts, then the earliest.
    run = "t[{1}].ss - t[{0}].ss - (t[{1}].s - t[{0}].s) * (t[{1}].s - t[{0}].s) / ({1} - {0})"
    last = f"(size(t) - 1 - {min_quarters})"
    cost = f"{run.format('i', 'j')} + {float(penalty)}D + best[{last} - j].cost"
    whole = run.format("i", "(size(t) - 1)")
    order = "named_struct('rounded', rint(({}) * 1e9D) + 0D, 'n', {}, 'at', {})"
    split = order.format(cost, f"size(best[{last} - j].cuts) + 1", "j")
    uncut = order.format(whole, "0", "-1")
    later = f"if(i + {min_quarters} <= {last}, sequence(i + {min_quarters}, {last}), cast(array() AS array<int>))"
    chosen = f"array_min(concat(array({uncut}), transform({later}, j -> {split}))).at"
    step = f"""transform(array({chosen}), j -> if(j < 0,
        named_struct('cost', {whole}, 'cuts', cast(array() AS array<int>)),
        named_struct('cost', {cost}, 'cuts', concat(array(j), best[{last} - j].cuts))))"""
    none = "cast(array() AS array<struct<cost: double, cuts: array<int>>>)"
    best = f"transform(array({sums}), t -> element_at(aggregate(sequence({last}, 0, -1), {none}, (best, i) -> concat(best, {step})), -1).cuts)"
    # exploding computes the cuts once, however often they are read below
    cut = series.select(*S.SERIES_KEYS, "rows", F.explode(F.expr(best)).alias("cuts")).where(F.size("cuts") > 0)
    ends = "concat(array(0), cuts, array(size(rows)))"
    means = f"""transform(sequence(1, size(cuts) + 1), i -> aggregate(
        slice(rows, {ends}[i - 1] + 1, {ends}[i] - {ends}[i - 1]), 0D, (t, r) -> t + r.v) / ({ends}[i] - {ends}[i - 1]))"""
    cut = cut.withColumn("means", F.expr(means)).select(*S.SERIES_KEYS, "rows", "means", F.posexplode("cuts").alias("i", "at"))
    before, after = F.expr("means[i]"), F.expr("means[i + 1]")
    return cut.select(
        *S.SERIES_KEYS,
        F.expr("rows[at].year").alias(S.YEAR),
        F.expr("rows[at].quarter").alias(S.QUARTER),
        before.alias("level_before"),
        after.alias("level_after"),
        F.when(before > 0, (after - before) / before * 100).alias("change_pct"),
    )

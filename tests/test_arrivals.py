"""Nowcast, versions, growth drivers, level changes and name matches against slow or hand-made results.

All lines and names are made up for the tests.
"""

from __future__ import annotations

import math
import random
import time
from collections import defaultdict
from datetime import datetime, timezone
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from regpanel.operators.coherent import coherent_forecast
from regpanel.operators.arrivals import growth_drivers, latest_quarter_nowcast, line_totals, panel_as_of, reported_quarters
from regpanel.operators.ingest import wide_to_quarterly
from regpanel.operators.levels import growth_change_points
from regpanel.operators.names import maker_name_matches
from regpanel.operators.quality import maker_spellings
from regpanel.plans import arrivals, profiles, quality
from tests.fixtures import panel_frame

WIDE = "exported_at timestamp, state string, maker string, vehicle_type string, year string, jan string, apr string"
day = lambda text: datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def wide(spark, rows):
    return spark.createDataFrame([(day(r[0]), *r[1:]) for r in rows], WIDE)


def test_line_totals_keep_what_lines_report(spark):
    lines = line_totals(wide(spark, [
        ("2021-01-05", " S ", "M", "2W ", "2020", "1,000", "-5"),
        ("2021-01-05", "S", "M", "2W", "2020.0", None, "NA"),
        ("2021-01-05", " ", "M", "2W", "2020", "0", ""),
        ("2021-01-05", "S", "M", None, "2020", "7", "7"),
    ]))
    assert {tuple(r)[1:] for r in lines.collect()} == {
        ("S", "M", "2W", 2020, 2, 1000.0, -5.0, True, False), (None, "M", "2W", 2020, 1, 0.0, 0.0, True, False),
    }
    assert [tuple(r) for r in reported_quarters(lines).collect()] == [(2020, 1)]


def test_nowcast_scales_by_the_lines_that_have_arrived(spark):
    closed = [("2019-01-05", "S", "M", "2W", "2018", "1", "1")] * 4 + [("2020-01-05", "S", "M", "2W", "2019", "1", "1")] * 8
    open_year = [("2021-01-05", "S", "M", "2W", "2020", "10", "")] * 4 + [("2021-03-01", "S", "M", "4W", "2020", "5", "5")]
    lines = line_totals(wide(spark, closed + open_year))
    found = latest_quarter_nowcast(lines, day("2021-02-01")).collect()
    assert [tuple(r) for r in found] == [("2W", 2020, 1, 40.0, 160.0)]  # 4 of 8 * 8 / 4 lines are there
    assert latest_quarter_nowcast(lines, day("2021-04-01")).count() == 0
    assert latest_quarter_nowcast(lines).count() == 3


def test_nowcast_beats_the_volume_so_far(spark, data_root):
    tables = f"{data_root}/sf0.01"
    final = {(r[0], r[1], r[2]): r[3] for r in arrivals.lines(spark, tables).groupBy("vehicle_type", "year").agg(
        *[F.sum(f"q{q}").alias(f"q{q}") for q in range(1, 5)]).selectExpr("vehicle_type", "year", "posexplode(array(q1, q2, q3, q4))").collect()}
    reported = expected = 0.0
    for year in range(2020, 2026):
        for row in arrivals.latest_quarter_nowcast(spark, tables, as_of=day(f"{year}-02-01")).collect():
            truth = final[row.vehicle_type, row.year, row.quarter - 1]
            reported += abs(row.reported - truth)
            expected += abs(row.expected - truth)
    assert expected < reported / 4


def test_history_gives_the_panel_of_any_time(spark, odd_dir, tmp_path):
    history = arrivals.panel_history(spark, odd_dir, location=str(tmp_path / "history"))
    lines = spark.read.parquet(f"{odd_dir}/registrations_wide.parquet")
    for time in (day("2019-03-01"), day("2023-02-10"), day("2030-01-01")):
        then = panel_as_of(history, time).collect()
        now = wide_to_quarterly(lines.where(F.col("exported_at") <= F.lit(time))).collect()
        key = lambda r: tuple(r)[:5]
        assert sorted(map(key, then)) == sorted(map(key, now))
        values = {key(r): tuple(r)[5:] for r in now}
        assert all(tuple(r)[5:] == pytest.approx(values[key(r)]) for r in then)


def test_drivers_of_growth_add_up(spark):
    lines = line_totals(wide(spark, [
        ("2020-01-05", "S", "M", "2W", "2019", "100", "50"), ("2021-01-05", None, "M", "2W", "2020", "150", "NA"),
        ("2021-01-05", "S", "N", "2W", "2020", "50", "-1"), ("2023-01-05", "S", "N", "2W", "2022", "50", "1"),
    ]))
    assert {tuple(r) for r in growth_drivers(lines).collect()} == {
        (2020, 1, "total", None, 200.0, 100.0, 100.0, 100.0), (2020, 1, "vehicle_type", "2W", 200.0, 100.0, 100.0, 100.0),
        (2020, 1, "maker", "M", 150.0, 100.0, 50.0, 50.0), (2020, 1, "maker", "N", 50.0, 0.0, 50.0, 50.0),
        (2020, 1, "state", None, 150.0, 0.0, 150.0, 150.0), (2020, 1, "state", "S", 50.0, 100.0, -50.0, -50.0),
    }


def slow_cuts(values: list[float], least: int, penalty: float) -> tuple[int, ...]:
    """The cheapest split among all splits."""
    y, best = [math.log(1 + max(v, 0)) for v in values], []
    for n in range(len(values) // least):
        for cuts in combinations(range(1, len(values)), n):
            runs = [y[a:b] for a, b in zip((0, *cuts), (*cuts, len(y)))]
            if min(map(len, runs)) >= least:
                best.append((round(sum((v - sum(r) / len(r)) ** 2 for r in runs for v in r) + penalty * n, 7), n, cuts))
    return min(best)[2]


@pytest.mark.parametrize("least, penalty", [(4, 1.0), (2, 0.3), (3, 0.0)])
def test_change_points_equal_exhaustive_search(spark, least, penalty):
    source, series = random.Random(6), {"flat": [5.0] * 12, "short": [1.0] * 3, "step": [10.0] * 6 + [1000.0] * 6, "gone": [-5.0] * 4 + [0.0] * 4 + [90.0] * 4}
    for n in range(25):
        level = lambda: source.choice([5, 50, 500, 5000])
        series[f"m{n}"] = [float(v * source.uniform(0.7, 1.4)) for v in (level(), level(), level()) for _ in range(source.randrange(1, 5))]
    quarter = lambda i: (2018 + i // 4, i % 4 + 1)
    rows = [(m, "2W", *quarter(i), v, None) for m, values in series.items() for i, v in enumerate(values)]
    rows += [("step", "2W", 2030, 1, 1e9, None)] * 1  # no line reports this quarter
    reported = spark.createDataFrame([quarter(i) for i in range(20)], "year int, quarter int")
    found = defaultdict(list)
    for row in growth_change_points(panel_frame(spark, rows), reported, least, penalty).orderBy("year", "quarter").collect():
        found[row.maker].append(row)
    for maker, values in series.items():
        cuts = slow_cuts(values, least, penalty) if len(values) >= least else ()
        assert [(r.year, r.quarter) for r in found[maker]] == [quarter(c) for c in cuts], maker
        for row, a, b, c in zip(found[maker], (0, *cuts), cuts, (*cuts[1:], len(values))):
            before, after = sum(values[a:b]) / (b - a), sum(values[b:c]) / (c - b)
            assert (row.level_before, row.level_after) == pytest.approx((before, after))
            assert row.change_pct == (pytest.approx((after - before) / before * 100) if before > 0 else None)


def test_change_points_of_many_long_series_take_seconds(spark):
    # made-up makers, each with a single step after 4 to 36 of 40 quarters
    rows = spark.range(1500).selectExpr("concat('m', id) AS maker", "'2W' AS vehicle_type", "cast(4 + id % 33 AS int) AS step", "explode(sequence(0, 39)) AS i")
    panel = rows.selectExpr("*", "2010 + i div 4 AS year", "i % 4 + 1 AS quarter", "if(i < step, 10D, 1000D) AS registrations")
    start = time.monotonic()
    found = growth_change_points(panel.drop("step", "i"), panel.select("year", "quarter").distinct()).collect()
    assert time.monotonic() - start < 60
    assert len(found) == 1500
    assert all((r.year - 2010) * 4 + r.quarter - 1 == 4 + int(r.maker[1:]) % 33 for r in found)


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("percent", [10, 25])
def test_name_matches_equal_all_pairs(spark, percent):
    source = random.Random(9)
    base = ["aaaaaaaaaaaaaaaaaaaaaaaa", "Ëxample Motors Limited", "North Wheel Works", "abababababababababababab", "Short", "Long Name " * 15]
    names = {*base, "aaaaaaaaaaaabaaaaaaaaaaa", "NORTH  wheelworks", "bbbbbbbbbbbbbbbbbbbb"}
    for name in base * 12:
        letters = list(name)
        for _ in range(source.randrange(1, 4)):
            at = source.randrange(len(letters))
            letters[at : at + source.randrange(2)] = source.choice(["", "x", "é", "a"])
        names.add("".join(letters).strip())
    panel = panel_frame(spark, [(name, "2W", 2020, 1, n % 9, None) for n, name in enumerate(sorted(names))])
    spelled = {r.main_maker: (r.name_volume, "".join(r.main_maker.lower().split())) for r in maker_spellings(panel).collect()}
    expected = set()
    for one, two in combinations(spelled, 2):
        (v, a), (w, b) = spelled[one], spelled[two]
        distance = edit_distance(a, b)
        if 100 * distance <= percent * max(len(a), len(b)):
            suspect, likely = (one, two) if v < w or v == w and one > two else (two, one)
            expected.add((suspect, likely, distance, spelled[suspect][0], spelled[likely][0]))
    found = [tuple(r) for r in maker_name_matches(maker_spellings(panel), percent).collect()]
    assert len(found) == len(set(found)) and set(found) == expected and len(expected) > 50


def test_name_matches_of_the_exports(spark, small_dir):
    assert all(r.volume <= r.likely_volume for r in quality.maker_name_matches(spark, small_dir).collect())


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_forecasts_add_up_and_beat_the_last_value(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    parts = defaultdict(float)
    for row in profiles.coherent_forecast(spark, tables).collect():
        assert row.forecast >= 0
        parts[row.level, row.vehicle_type if row.level != "vehicle_type" else None, row.year, row.quarter] += row.forecast
        if row.level == "vehicle_type":
            parts["category", row.vehicle_type, row.year, row.quarter] = row.forecast
    categories = {key: v for key, v in parts.items() if key[0] == "category"}
    assert len({key[2:] for key in categories}) == 4 and categories
    for (_, name, *quarter), value in categories.items():
        assert parts["maker", name, *quarter] == pytest.approx(value) == pytest.approx(parts["state", name, *quarter])
        assert parts["vehicle_type", None, *quarter] == pytest.approx(parts["total", None, *quarter])

    lines = arrivals.lines(spark, tables)
    keys = {"total": (), "vehicle_type": ("vehicle_type",), "maker": ("vehicle_type", "maker"), "state": ("vehicle_type", "state")}
    sums = {level: {} for level in keys}
    for level, columns in keys.items():
        totals = lines.groupBy("year", *columns).agg(*[F.sum(f"q{q}").alias(f"q{q}") for q in range(1, 5)])
        for row in totals.collect():
            for q in range(1, 5):
                sums[level][(row.year * 4 + q - 1, *[row[c] for c in columns])] = row[f"q{q}"]
    errors = defaultdict(lambda: [0.0, 0.0])
    held_back = profiles.coherent_forecast(spark, tables, held_back=4).collect()
    origin = min(row.year * 4 + row.quarter - 1 for row in held_back) - 1
    for row in held_back:
        name = {"total": (), "vehicle_type": (row.vehicle_type,)}.get(row.level, (row.vehicle_type, row.name))
        truth = sums[row.level].get((row.year * 4 + row.quarter - 1, *name), 0)
        errors[row.level][0] += abs(row.forecast - truth)
        errors[row.level][1] += abs(sums[row.level].get((origin, *name), 0) - truth)
    assert len(errors) == 4 and all(ours < repeated for ours, repeated in errors.values())


def test_forecast_of_an_empty_table(spark):
    assert coherent_forecast(line_totals(wide(spark, []))).count() == 0

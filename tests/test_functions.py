"""Column functions: lenient parsing, trimming, bands and rounding."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from regpanel.functions import (
    concentration_band,
    growth_direction,
    hhi_band,
    lenient_double,
    lenient_integral,
    lenient_timestamp_ntz,
    momentum_band,
    month_count,
    month_counts,
    round_half_even,
    trim_unicode,
    volatility_colour,
)


def _eval(spark, values, fn, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_month_count_cleans_and_zero_fills(spark):
    cells = ["1,200", "'45'", '"45"', "1 80", "-", "n/a", "", None, "nan", "inf", "1d", "1e3", "12.5", "-7", "abc", "∞", "0x1F", "1.2.3"]
    expected = [1200, 45, 45, 180, 0, 0, 0, 0, 0, 0, 0, 1000, 12.5, -7, 0, 0, 0, 0]
    assert _eval(spark, cells, month_count) == expected


def test_lenient_double_rejects_special_values(spark):
    values = [" 12 ", "12", "+3.5", ".5", "5.", "1e400", "NaN", "Infinity", "1,200", "", None]
    got = _eval(spark, values, lenient_double)
    assert got == [None, 12.0, 3.5, 0.5, 5.0, None, None, None, None, None, None]


def test_lenient_integral_years(spark):
    values = ["2023", "2023.0", "2023.", "+2023", "2.023e3", "2023.5", "2023.50", "unknown", "", None, "99999999999", "1d", "inf"]
    got = _eval(spark, values, lenient_integral)
    assert got == [2023, 2023, 2023, 2023, 2023, None, None, None, None, None, None, None, None]


def test_trim_unicode_strips_tabs_and_no_break_spaces(spark):
    got = _eval(spark, [" 2W\t", " \t2W \t", "2W　", "Lmv", "  ", "A B"], trim_unicode)
    assert got == ["2W", "2W", "2W", "Lmv", "", "A B"]


def test_lenient_timestamp(spark):
    got = _eval(
        spark,
        ["2023-06-01", " 2023-06-01 10:20:30 ", "01/06/2023", "2023-13-01", "2023-02-30", "junk", "", None],
        lenient_timestamp_ntz,
    )
    assert got == [dt.datetime(2023, 6, 1), dt.datetime(2023, 6, 1, 10, 20, 30), None, None, None, None, None, None]


def test_round_half_even_after_scaling(spark):
    got = _eval(spark, [12.25, 12.35, 0.125, -2.5], lambda c: round_half_even(c, 1), "v double")
    assert got == [12.2, 12.4, 0.1, -2.5]


@pytest.mark.parametrize(
    "fn, values, expected",
    [
        (concentration_band, [80.0, 80.1, 60.0, 60.5, None], ["Moderately Concentrated", "Highly Concentrated", "Fragmented", "Moderately Concentrated", None]),
        (hhi_band, [2500.0, 2500.5, 1500.0, 1501.0, None], ["Moderately Concentrated", "Highly Concentrated", "Competitive", "Moderately Concentrated", None]),
        (momentum_band, [70.0, 70.5, 40.0, 41.0, None], ["Moderate", "Strong", "Weak", "Moderate", None]),
        (volatility_colour, [9.99, 10.0, 24.9, 25.0, None], ["green", "yellow", "yellow", "red", "red"]),
        (growth_direction, [1.0, -1.0, 0.0, None], ["up", "down", "flat", None]),
    ],
)
def test_band_boundaries(spark, fn, values, expected):
    assert _eval(spark, values, fn, "v double") == expected


def test_parsing_takes_the_whole_text(spark):
    assert _eval(spark, ["45\n", "45"], month_count) == [0, 45]
    years = ["2023", "2023.0", "2.023e3", "2023.0000000001", "２０２３", "-5", "99999999999", "", None]
    assert _eval(spark, years, lenient_integral) == [2023, 2023, 2023, None, None, -5, None, None, None]
    # decimals too small to be kept by the cast still count
    tiny = ["1e-30", "2023." + "0" * 30 + "1", "2023." + "0" * 30, "-0.0", "20230e-1", "0e5", "2e3", "-20.0e1"]
    assert _eval(spark, tiny, lenient_integral) == [None, None, 2023, 0, 2023, 0, 2000, -200]
    times = ["2023-01-02 10:20:59", "2023-01-02 10:20:60", "2023-01-02"]
    assert _eval(spark, times, lenient_timestamp_ntz) == [dt.datetime(2023, 1, 2, 10, 20, 59), None, dt.datetime(2023, 1, 2)]


def test_counts_of_several_cells_equal_the_count_of_each(spark):
    cells = ["45", "1,234", "'7'", "1 80", "-3", "12.5", "1e3", "1e999", "1d", "inf", "NaN", "", "45\n", None]
    frame = spark.createDataFrame([cells], ", ".join(f"c{i} string" for i in range(len(cells))))
    columns = [F.col(name) for name in frame.columns]
    assert frame.select(month_counts(columns)).first()[0] == list(frame.select(*map(month_count, columns)).first())


def test_plain_numbers_are_parsed_before_any_cleaning(spark):
    # made-up cells: plain, padded, signed, very long, words and digits of another script
    cells = ["7", "007", "123456789012345", "1234567890123456", "9" * 400, "1,234", " 5", "-3", "12.5", "1e3", "", "NaN", "5\n", "\u0663", None]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    both = df.select(F.element_at(month_counts([F.col("c")]), 1).alias("many"), month_count("c").alias("one"))
    assert all(row.many == row.one for row in both.collect())
    years = df.select(lenient_integral("c")).collect()
    assert [y[0] for y in years] == [7, 7, None, None, None, None, 5, -3, None, 1000, None, None, None, None, None]
    for parsed, cleaning in ((month_counts([F.col("c")]), "translate("), (lenient_integral("c"), "regexp_replace(")):
        plan = df.select(parsed)._jdf.queryExecution().analyzed().toString()
        assert -1 < plan.find("^[0-9]{1,") < plan.find(cleaning)

"""Lenient number parsing and numeric helpers.

Exports hold counts as text with separators, quotes, missing-value tokens and junk.
Spark's own cast accepts ``inf``, ``nan`` and Java suffixes such as ``1d``, so a value
is first matched against a plain decimal pattern and only then cast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), and an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Digits alone, few enough to be exact as a double. Nearly every cell is like this, so it is looked for first.
PLAIN_COUNT = r"^[0-9]{1,15}\z"
PLAIN_INT = r"^[0-9]{1,9}\z"

# Characters deleted from a monthly count before parsing: comma, space and both quotes.
COUNT_NOISE = ",' \""

_INT_MIN = -(2**31)
_INT_MAX = 2**31 - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_double(col: Column | str) -> Column:
    """The value of a plain decimal number, else null (blanks, words, inf, nan, overflow)."""
    c = _col(col).cast("string")
    value = c.try_cast("double")
    # NaN compares above infinity in Spark, so this also rejects anything that parsed to NaN.
    return F.when(c.rlike(DECIMAL_PATTERN) & (F.abs(value) < F.lit(float("inf"))), value)


def lenient_integral(col: Column | str) -> Column:
    """An integral plain decimal number as an int (``'2023.0'`` and ``'2.023e3'`` give
    2023), else null.

    The decimal cast accepts exactly plain decimal notation (sign, digits, fraction,
    exponent) and rejects ``inf``, ``nan`` and type suffixes; digits of other scripts are
    replaced first, as it would accept them. It rounds away what comes after 28 decimals, as in
    ``1e-30``. A text that is long enough or has a negative exponent must therefore have the same
    digits as its value, outer zeros aside. Up to nine digits alone are cast at once, as the checks
    take far longer than the cast.
    """
    given = _col(col).cast("string")
    text = F.regexp_replace(given, "[^ -~]", "?")
    d = text.try_cast("decimal(38,28)")
    whole = d.try_cast("int")
    written = F.btrim(F.regexp_replace(text, "[eE].*|[^0-9]", ""), F.lit("0"))
    exact = (F.length(text) <= 28) & ~F.contains(text, F.lit("-"))
    exact |= written == F.btrim(F.abs(whole.cast("long")).cast("string"), F.lit("0"))
    return F.when(given.rlike(PLAIN_INT), given.try_cast("int")).when((d == F.floor(d)) & exact, whole)


def bare_cell(col: Column | str) -> Column:
    """A monthly count cell without commas, spaces and quotes."""
    return F.translate(_col(col).cast("string"), COUNT_NOISE, "")


def month_count(col: Column | str) -> Column:
    """The number in a monthly count cell, 0 when it holds none."""
    return F.coalesce(lenient_double(bare_cell(col)), F.lit(0.0))


def month_counts(cols: Sequence[Column]) -> Column:
    """:func:`month_count` of several cells, as an array.

    With one expression per cell, the code that Spark generates for a line grows too large for the
    JVM to compile, and a line takes several times as long. Only cells that are not plain digits are
    cleaned before they are parsed.
    """
    plain = lambda c: F.when(c.rlike(PLAIN_COUNT), c.try_cast("bigint").cast("double"))  # the faster way for digits alone
    return F.transform(F.array(*cols), lambda c: plain(c).when(c.isNull(), F.lit(0.0)).otherwise(month_count(c)))


def round_half_even(col: Column | str, digits: int) -> Column:
    """Rounds after scaling by 10**digits, halves to even (``12.25`` gives ``12.2``)."""
    scale = float(10**digits)
    return F.rint(_col(col) * F.lit(scale)) / F.lit(scale)


def safe_pct(part: Column | str, whole: Column | str) -> Column:
    """``part / whole * 100``, null when the whole is zero or null."""
    return F.try_divide(_col(part), F.when(_col(whole) != 0, _col(whole))) * F.lit(100.0)

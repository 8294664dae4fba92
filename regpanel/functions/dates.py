"""Lenient date parsing for exported text dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from regpanel.functions.text import trim_unicode

# ISO calendar date with an optional wall-clock time: YYYY-MM-DD[ HH:MM:SS].
ISO_DATE_TIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})( ([0-9]{2}):([0-9]{2}):([0-5][0-9]))?\z"


def lenient_timestamp_ntz(col: Column | str) -> Column:
    """Parses ``YYYY-MM-DD`` or ``YYYY-MM-DD HH:MM:SS`` to a timestamp without time zone.

    Anything else, including day-first dates and impossible dates, gives null.
    """
    s = trim_unicode(col)
    ok = s.rlike(ISO_DATE_TIME)

    def part(i: int) -> Column:
        return F.regexp_extract(s, ISO_DATE_TIME, i).cast("int")

    def time_part(i: int) -> Column:
        return F.coalesce(F.when(F.regexp_extract(s, ISO_DATE_TIME, i) != "", part(i)), F.lit(0))

    ts = F.try_make_timestamp_ntz(part(1), part(2), part(3), time_part(5), time_part(6), time_part(7))
    return F.when(ok, ts)

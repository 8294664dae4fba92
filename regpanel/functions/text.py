"""Text cleanup that stays inside Spark's generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property: tab, line feed, vertical tab,
# form feed, carriage return, space, next line, no-break space, ogham space mark,
# en quad through hair space, line separator, paragraph separator, narrow no-break
# space, medium mathematical space and ideographic space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_unicode(col: Column | str) -> Column:
    """Strips Unicode white space from both ends of a string; case and inner text stay.

    Spark's plain ``trim`` removes only the space character, so exports padded with
    tabs or no-break spaces would otherwise split one name into several.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c.cast("string"), F.lit(WHITE_SPACE))


def is_present(col: Column | str) -> Column:
    """True when a (trimmed) text value is neither null nor empty."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (F.length(c) > 0)

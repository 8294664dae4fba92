"""Column expressions used by the operators: lenient parsing, trimming, bands, rounding."""

from regpanel.functions.bands import (
    concentration_band,
    growth_direction,
    hhi_band,
    momentum_band,
    volatility_colour,
)
from regpanel.functions.numbers import (
    DECIMAL_PATTERN,
    bare_cell,
    lenient_double,
    lenient_integral,
    month_count,
    month_counts,
    round_half_even,
    safe_pct,
)
from regpanel.functions.text import WHITE_SPACE, is_present, trim_unicode
from regpanel.functions.dates import lenient_timestamp_ntz

__all__ = [
    "DECIMAL_PATTERN",
    "WHITE_SPACE",
    "bare_cell",
    "concentration_band",
    "growth_direction",
    "hhi_band",
    "is_present",
    "lenient_double",
    "lenient_integral",
    "lenient_timestamp_ntz",
    "momentum_band",
    "month_count",
    "month_counts",
    "round_half_even",
    "safe_pct",
    "trim_unicode",
    "volatility_colour",
]

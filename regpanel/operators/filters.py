"""Dashboard selections: categories, years, makers, minimum volume and growth range.

The maker ranking behind the default selection comes from the unfiltered panel, and
the growth values of kept rows come from their unfiltered series: filtering never
recomputes growth.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regpanel import schema as S

TOP_MAKERS_DEFAULT = 15
CUSTOM_MAKERS_DEFAULT = 10


@dataclass(frozen=True)
class Selection:
    """The dashboard's filter controls.

    ``vehicle_types``: categories to keep; None keeps all, an empty tuple keeps none.
    ``year_from`` / ``year_to``: inclusive bounds; None means unbounded.
    ``maker_mode``: ``'top15'`` keeps the 15 largest makers of the unfiltered panel,
    ``'all'`` every maker, ``'custom'`` the listed ``makers`` (the 10 largest when the
    list is None or empty).
    ``min_registrations``: row-level minimum; the default 0 drops negative corrections.
    ``growth_range``: inclusive (lo, hi) bounds on growth; rows without growth stay.
    """

    vehicle_types: tuple[str, ...] | None = None
    year_from: int | None = None
    year_to: int | None = None
    maker_mode: str = "top15"
    makers: tuple[str, ...] | None = None
    min_registrations: float = 0.0
    growth_range: tuple[float, float] | None = None

    def __post_init__(self) -> None:
        if self.maker_mode not in ("top15", "all", "custom"):
            raise ValueError(f"maker_mode must be 'top15', 'all' or 'custom', not {self.maker_mode!r}")
        if self.growth_range is not None and len(self.growth_range) != 2:
            raise ValueError("growth_range must be a (lo, hi) pair")

    def maker_count(self, available: int | None = None) -> int | None:
        """Number of makers the selection names; ranked modes are capped by ``available``."""
        if self.maker_mode == "custom" and self.makers:
            return len(self.makers)
        if self.maker_mode == "all":
            return available
        n = TOP_MAKERS_DEFAULT if self.maker_mode == "top15" else CUSTOM_MAKERS_DEFAULT
        return n if available is None else min(n, available)


def maker_volumes(df: DataFrame) -> DataFrame:
    """Volume (sum of registrations) per maker."""
    return df.groupBy(S.MAKER).agg(F.sum(S.REGISTRATIONS).alias("volume"))


def largest_makers(df: DataFrame, n: int) -> DataFrame:
    """The ``n`` makers of largest volume, ties by name; at most ``n`` rows.

    Plans as a partial top-k per partition and one merge of at most ``n`` rows each.
    """
    return maker_volumes(df).orderBy(F.desc("volume"), F.asc(S.MAKER)).limit(n)


def keep_largest_makers(panel: DataFrame, n: int, ranked_on: DataFrame | None = None) -> DataFrame:
    """Rows of the ``n`` largest makers of ``ranked_on`` (default: ``panel`` itself).

    The ranked side has at most ``n`` rows, so broadcasting it is bounded by ``n``.
    """
    top = largest_makers(ranked_on if ranked_on is not None else panel, n).select(S.MAKER)
    return panel.join(F.broadcast(top), S.MAKER, "left_semi")


def filter_categories(panel: DataFrame, types: tuple[str, ...] | list[str] | None) -> DataFrame:
    """Keeps listed categories; None keeps all and an empty list keeps nothing."""
    if types is None:
        return panel
    if len(types) == 0:
        return panel.where(F.lit(False))
    return panel.where(F.col(S.VEHICLE_TYPE).isin(list(types)))


def filter_years(panel: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Inclusive year range; a missing bound is open."""
    if lo is not None:
        panel = panel.where(F.col(S.YEAR) >= F.lit(lo))
    if hi is not None:
        panel = panel.where(F.col(S.YEAR) <= F.lit(hi))
    return panel


def filter_min_volume(panel: DataFrame, minimum: float = 0.0) -> DataFrame:
    """Rows with registrations at least ``minimum``."""
    return panel.where(F.col(S.REGISTRATIONS) >= F.lit(float(minimum)))


def filter_growth_range(panel: DataFrame, lo: float, hi: float) -> DataFrame:
    """Rows whose growth lies in [lo, hi] or is null."""
    g = F.col(S.GROWTH)
    return panel.where(g.between(float(lo), float(hi)) | g.isNull())


def growth_rows(df: DataFrame) -> DataFrame:
    """Rows with a quarter-over-quarter growth value."""
    return df.where(F.col(S.GROWTH).isNotNull())


def filter_makers(panel: DataFrame, mode: str = "top15", makers: tuple[str, ...] | list[str] | None = None) -> DataFrame:
    """Maker control: top 15 of the panel, all, or a custom list (default the top 10)."""
    if mode == "all":
        return panel
    if mode == "custom" and makers:
        return panel.where(F.col(S.MAKER).isin(list(makers)))
    n = TOP_MAKERS_DEFAULT if mode == "top15" else CUSTOM_MAKERS_DEFAULT
    return keep_largest_makers(panel, n)


def apply_selection(panel: DataFrame, selection: Selection | None = None) -> DataFrame:
    """The panel under a selection; rows are unchanged panel rows.

    The maker ranking is taken on the unfiltered ``panel``; all other controls are
    row predicates that Catalyst combines into one filter.
    """
    sel = selection or Selection()
    out = filter_makers(panel, sel.maker_mode, sel.makers)
    out = filter_categories(out, sel.vehicle_types)
    out = filter_years(out, sel.year_from, sel.year_to)
    out = filter_min_volume(out, sel.min_registrations)
    if sel.growth_range is not None:
        out = filter_growth_range(out, *sel.growth_range)
    return out


def slice_panel(df: DataFrame, makers: list[str] | None = None, years: list[int] | None = None) -> DataFrame:
    """Drill-down to the given makers and/or years (exact matches)."""
    if makers is not None:
        df = df.where(F.col(S.MAKER).isin(list(makers)))
    if years is not None:
        df = df.where(F.col(S.YEAR).isin([int(y) for y in years]))
    return df

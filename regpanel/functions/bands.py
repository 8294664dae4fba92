"""Threshold bands that label the market metrics; a null metric gets a null band."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def concentration_band(top_share_pct: Column | str) -> Column:
    """Share of the largest makers: over 80 highly, over 60 moderately concentrated."""
    c = _col(top_share_pct)
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(c > 80, "Highly Concentrated")
        .when(c > 60, "Moderately Concentrated")
        .otherwise("Fragmented")
    )


def hhi_band(hhi: Column | str) -> Column:
    """Herfindahl-Hirschman index: over 2500 highly, over 1500 moderately concentrated."""
    c = _col(hhi)
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(c > 2500, "Highly Concentrated")
        .when(c > 1500, "Moderately Concentrated")
        .otherwise("Competitive")
    )


def momentum_band(positive_pct: Column | str) -> Column:
    """Share of positive growth observations: over 70 strong, over 40 moderate."""
    c = _col(positive_pct)
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(c > 70, "Strong")
        .when(c > 40, "Moderate")
        .otherwise("Weak")
    )


def volatility_colour(volatility: Column | str) -> Column:
    """Stability colour of growth volatility: under 10 green, under 25 yellow, else red.

    A single observation has no deviation; it counts as unstable (red).
    """
    c = _col(volatility)
    return F.when(c < 10, "green").when(c < 25, "yellow").otherwise("red")


def growth_direction(avg_growth: Column | str) -> Column:
    """Direction of a mean growth: up, down or flat; null without a mean."""
    c = _col(avg_growth)
    return F.when(c > 0, "up").when(c < 0, "down").when(c == 0, "flat")

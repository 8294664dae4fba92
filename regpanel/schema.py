"""Column names and schemas shared by the whole library."""

from __future__ import annotations

MAKER = "maker"
VEHICLE_TYPE = "vehicle_type"
YEAR = "year"
QUARTER = "quarter"
YEAR_QUARTER = "year_quarter"
REGISTRATIONS = "registrations"
LAST_QUARTER = "registrations_last_quarter"
GROWTH = "qoq_growth_pct"

SERIES_KEYS = (MAKER, VEHICLE_TYPE)
PANEL_KEYS = (MAKER, VEHICLE_TYPE, YEAR, QUARTER)

# Column order of the quarterly panel.
PANEL_COLUMNS = (
    MAKER,
    VEHICLE_TYPE,
    YEAR,
    QUARTER,
    YEAR_QUARTER,
    REGISTRATIONS,
    LAST_QUARTER,
    GROWTH,
)

PANEL_DDL = (
    "maker string, vehicle_type string, year int, quarter int, year_quarter string, "
    "registrations double, registrations_last_quarter double, qoq_growth_pct double"
)

# Month columns of the wide export in calendar order; quarter q holds months 3q-2..3q.
MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")

# Column names used by the exported files, in export order.
EXPORT_NAMES = {
    MAKER: "Maker",
    VEHICLE_TYPE: "vehicle_type",
    YEAR: "year",
    QUARTER: "quarter",
    REGISTRATIONS: "registrations",
    YEAR_QUARTER: "year_quarter",
    LAST_QUARTER: "registrations_last_quarter",
    GROWTH: "QoQ_growth_%",
}

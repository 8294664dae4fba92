"""Saved views applied all at once."""

from __future__ import annotations

from pyspark.sql import functions as F

from regpanel.operators.views import view_filtered_summaries, view_kpi_summaries, view_selected_rows
from tests.fixtures import panel_frame

VIEWS_DDL = (
    "view_id bigint, vehicle_types array<string>, year_from int, year_to int, maker_mode string, "
    "makers array<string>, min_registrations double, growth_lo double, growth_hi double"
)


def test_view_semantics(spark):
    # Made-up panel: maker Mi has volume i, so the ranking is M30 > M29 > ... > M1.
    rows = [(f"M{i}", "2W" if i % 2 else "3W", 2020 + i % 3, 1, float(i), (i % 5) * 30.0 - 60 if i % 4 else None) for i in range(1, 31)]
    panel = panel_frame(spark, rows)
    views = spark.createDataFrame(
        [
            (1, None, None, None, "all", None, 0.0, None, None),
            (2, [], None, None, "all", None, 0.0, None, None),
            (3, ["2W"], 2021, 2021, "top15", None, 0.0, None, None),
            (4, None, None, None, "custom", ["M1", "M2", "nobody"], 0.0, None, None),
            (5, None, None, None, "custom", [], 0.0, None, None),
            (6, None, None, None, "all", None, 0.0, -30.0, 0.0),
            (7, None, None, None, "all", None, 25.0, None, 50.0),
        ],
        VIEWS_DDL,
    )
    got = {r.view_id: r for r in view_filtered_summaries(panel, views).collect()}
    pdf = panel.toPandas()
    assert got[1].records == 30 and got[1].volume == float(sum(range(1, 31)))
    assert got[2].records == 0 and got[2].volume is None
    top15 = {f"M{i}" for i in range(16, 31)}
    exp3 = pdf[(pdf.vehicle_type == "2W") & (pdf.year == 2021) & pdf.maker.isin(top15)]
    assert got[3].records == len(exp3)
    assert got[4].records == 2 and got[4].makers == 2
    assert got[5].records == 10
    g = pdf.qoq_growth_pct
    assert got[6].records == int(((g >= -30) & (g <= 0) | g.isna()).sum())
    assert got[7].records == 6
    kpis = {r.view_id: r for r in view_kpi_summaries(panel, views).collect()}
    assert kpis[2].total_registrations is None and kpis[2].leading_maker is None
    assert kpis[1].leading_maker == "M30"
    assert view_selected_rows(panel, views).where(F.col("view_id") == 5).select("maker").distinct().count() == 10

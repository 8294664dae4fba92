"""Exports: round trips, order across part files, explicit nulls and sidecars."""

from __future__ import annotations

import csv
import glob
import json
import os
from datetime import datetime

from pyspark.sql import functions as F

from regpanel import schema as S
from regpanel.operators.filters import Selection, apply_selection
from regpanel.sinks import export as X
from tests.fixtures import panel_frame

# Made-up rows: a maker name with a comma and a quote, null growth and a fraction.
ROWS = [
    ('ACME, "THE" WORKS', "2W", 2023, 1, 10.5, None),
    ("ZETA", "4W", 2023, 1, 7, 12.5),
    ("BETA", "2W", 2022, 4, 3, -50.0),
    ("BETA", "2W", 2023, 1, 4, 33.3),
]


def _panel(spark):
    return panel_frame(spark, ROWS).repartition(3)


def _sorted_panel(df):
    return sorted(tuple(r) for r in df.select(*S.PANEL_COLUMNS).collect())


def test_csv_round_trip_and_order(spark, tmp_path):
    path = str(tmp_path / "csv")
    p = _panel(spark)
    X.export_csv(p, path)
    assert _sorted_panel(X.read_csv_export(spark, path)) == _sorted_panel(p)
    lines = []
    for f in sorted(glob.glob(os.path.join(path, "part-*.csv"))):
        with open(f, encoding="utf-8") as fh:
            content = fh.read().splitlines()
        assert content[0] == "Maker,vehicle_type,year,quarter,registrations,year_quarter,registrations_last_quarter,QoQ_growth_%"
        lines += content[1:]
    parsed = list(csv.reader(lines))
    order = [(r[5], r[1], r[0]) for r in parsed]
    assert len(parsed) == 4 and order == sorted(order)
    assert parsed[1][0] == 'ACME, "THE" WORKS' and parsed[1][6] == ""


def test_json_round_trip_with_explicit_nulls(spark, tmp_path):
    path = str(tmp_path / "json")
    p = _panel(spark)
    X.export_json(p, path)
    assert _sorted_panel(X.read_json_export(spark, path)) == _sorted_panel(p)
    objs = []
    for f in sorted(glob.glob(os.path.join(path, "part-*.json"))):
        with open(f, encoding="utf-8") as fh:
            objs += [json.loads(x) for x in fh if x.strip()]
    assert all("QoQ_growth_%" in o and "registrations_last_quarter" in o for o in objs)
    assert [o["year_quarter"] for o in objs] == sorted(o["year_quarter"] for o in objs)


def test_metadata_and_manifest(spark, tmp_path):
    p = _panel(spark)
    as_of = datetime(2026, 3, 4, 5, 6, 7)
    lines = X.export_csv_with_metadata(p, p, str(tmp_path / "m"), Selection(), as_of).orderBy("line_no").collect()
    texts = [r.text for r in lines]
    assert texts[0] == "# Vehicle Registration Analytics Export"
    assert texts[1] == "# Generated: 2026-03-04 05:06:07"
    assert texts[3] == "# - Vehicle Types: 2W, 4W"
    assert texts[4] == "# - Years: 2022 to 2023"
    assert texts[5] == "# - Manufacturers: 3 selected"
    assert texts[6] == "# - Total Records: 4"
    assert texts[7] == "# - Total Registrations: 24.5"
    assert texts[8] == "#"
    m = X.export_json_with_manifest(p, p, str(tmp_path / "j"), Selection(), datetime(2026, 3, 4, 5, 6, 7, 250)).collect()[0]
    assert m.export_date == "2026-03-04T05:06:07.000250"
    assert (m.total_records, m.total_registrations) == (4, 24)
    assert m.filters.vehicle_types == ["2W", "4W"] and m.filters.years == [2022, 2023]
    assert m.filters.manufacturers_count == 3


def test_export_summary(spark):
    p = _panel(spark)
    rows = {r.metric: r.value for r in X.export_summary(p, p, Selection(), datetime(2026, 1, 1)).collect()}
    assert rows["Total Records"] == "4"
    assert rows["Total Registrations"] == "24.5"
    assert rows["Date Range"] == "2022 - 2023"
    assert rows["First Quarter"] == "2022-Q4" and rows["Last Quarter"] == "2023-Q1"
    assert rows["Manufacturers Present"] == "3"


def test_grouped_number(spark):
    df = spark.createDataFrame([(1234567.0,), (12.25,), (0.0,)], "v double")
    assert [r[0] for r in df.select(X.grouped_number(F.col("v"))).collect()] == ["1,234,567.0", "12.25", "0.0"]


def test_exports_follow_the_selection(spark, tmp_path):
    # made-up rows: a name with a line break, a large number and categories left out
    rows = [("ACME\nWORKS", "2W", 2021, 1, 27_345_678.0, 12.5), ("BETA", "4W", 2022, 1, 5, None), ("BETA", "3W", 2020, 1, 5, None)]
    panel = panel_frame(spark, rows)
    selection = Selection(vehicle_types=("2W",), year_from=2021, year_to=2021, maker_mode="all")
    chosen = apply_selection(panel, selection)
    lines = X.export_csv_with_metadata(chosen, panel, str(tmp_path / "m"), selection, datetime(2026, 1, 1)).collect()
    texts = [r.text for r in lines]
    assert "# - Vehicle Types: 2W" in texts and "# - Years: 2021 to 2021" in texts
    assert _sorted_panel(X.read_csv_export(spark, str(tmp_path / "m"))) == _sorted_panel(chosen)
    written = "".join(open(f, encoding="utf-8").read() for f in glob.glob(str(tmp_path / "m" / "part-*.csv")))
    assert "27345678.0," in written and "E7" not in written
    filters = X.manifest(chosen, panel, selection, datetime(2026, 1, 1)).collect()[0].filters
    assert (filters.vehicle_types, filters.years) == (["2W"], [2021])


def test_plain_number(spark):
    values = [12345678.5, 1e7, -2.5e9, 0.00012, 12.25, None, 1e300]
    table = spark.createDataFrame([(v,) for v in values], "v double")
    texts = [r[0] for r in table.select(X.plain_number(F.col("v"))).collect()]
    assert texts == ["12345678.5", "10000000.0", "-2500000000.0", "0.00012", "12.25", None, "1.0E300"]


def test_saved_views_are_exported_with_their_own_selection(spark, tmp_path):
    rows = [("A", "2W", 2020, 1, 10.9, None), ("B", "4W", 2021, 1, 5, None), ("B", "2W", 2021, 2, 1, None)]
    schema = "view_id long, vehicle_types array<string>, year_from int, year_to int, maker_mode string, " \
        "makers array<string>, min_registrations double, growth_lo double, growth_hi double"
    views = [
        (1, None, None, None, "all", None, 0.0, None, None),
        (2, ["4W", "3W"], 2021, None, "top15", None, 0.0, None, None),
        (3, None, None, 2020, "custom", ["B", "B", "Z"], 0.0, None, None),
    ]
    path = str(tmp_path / "views")
    panel = panel_frame(spark, rows)
    result = X.export_views_json(panel, spark.createDataFrame(views, schema), path, datetime(2024, 5, 6, 7, 8, 9))
    assert {r.view_id: (r.total_records, r.total_registrations, *r.filters) for r in result.collect()} == {
        1: (3, 16, ["2W", "4W"], [2020, 2021], 2),
        2: (1, 5, ["4W", "3W"], [2021], 2),
        3: (0, 0, ["2W", "4W"], [2020], 2),
    }
    assert {r.export_date for r in result.collect()} == {"2024-05-06T07:08:09"}
    kept = [r.Maker for r in spark.read.json(f"{path}/data/view_id=1").collect()]
    assert kept == ["A", "B", "B"]
    assert [r.maker for r in X.read_json_export(spark, f"{path}/data/view_id=2").collect()] == ["B"]

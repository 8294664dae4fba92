"""Ingest: the wide export and the precomputed text panel to the quarterly panel."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from regpanel import schema as S
from regpanel.operators.ingest import clean_quarterly, monthly_long, quarterly_sums, wide_to_quarterly
from regpanel.sources.monthly import load_monthly_metrics
from regpanel.sources.panel import PanelUnavailableError, load_panel
from tests.fixtures import (
    QUARTERLY_DIRTY_HEADER,
    QUARTERLY_DIRTY_ROWS,
    WIDE_DIRTY_HEADER,
    WIDE_DIRTY_PANEL,
    WIDE_DIRTY_ROWS,
    text_frame,
)


@pytest.fixture(scope="module")
def wide(spark):
    return text_frame(spark, WIDE_DIRTY_HEADER, WIDE_DIRTY_ROWS)


def test_wide_dirty_panel(wide):
    panel = wide_to_quarterly(wide)
    assert panel.columns == list(S.PANEL_COLUMNS)
    rows = panel.collect()
    assert len(rows) == 20
    got = {}
    for r in rows:
        regs, growth = got.setdefault((r.maker, r.vehicle_type, r.year), ([None] * 4, [None] * 4))
        regs[r.quarter - 1] = r.registrations
        growth[r.quarter - 1] = None if r.qoq_growth_pct is None else round(r.qoq_growth_pct, 6)
        assert r.year_quarter == f"{r.year}-Q{r.quarter}"
    assert got == {k: ([float(x) for x in v[0]], [None if g is None else float(g) for g in v[1]]) for k, v in WIDE_DIRTY_PANEL.items()}


def test_monthly_long_sums_to_panel(wide):
    long = monthly_long(wide)
    assert long.count() == 36
    assert set(r.month for r in long.select("month").distinct().collect()) == {"JAN", "FEB", "MAR", "APR", "JUL", "OCT"}
    by_quarter = long.groupBy(*S.PANEL_KEYS).agg(F.sum(S.REGISTRATIONS).alias("r"))
    panel = wide_to_quarterly(wide).select(*S.PANEL_KEYS, F.col(S.REGISTRATIONS).alias("p"))
    joined = by_quarter.join(panel, list(S.PANEL_KEYS), "full_outer")
    assert joined.where(F.col("r").isNull() | F.col("p").isNull() | (F.col("r") != F.col("p"))).count() == 0


def test_no_month_column_is_an_error(spark):
    keys_only = text_frame(spark, ["maker", "vehicle_type", "year"], [["A", "2W", "2023"]])
    with pytest.raises(ValueError, match="month"):
        wide_to_quarterly(keys_only)


def test_ingest_does_not_depend_on_partitioning(wide):
    one = sorted(wide_to_quarterly(wide.coalesce(1)).collect())
    many = sorted(wide_to_quarterly(wide.repartition(7)).collect())
    assert one == many


def test_quarterly_sums_are_zero_filled(wide):
    sums = {(r.maker, r.year, r.quarter): r.registrations for r in quarterly_sums(wide).collect()}
    assert sums[("ALPHA", 2023, 4)] == 0.0
    assert sums[("ALPHA", 2022, 3)] == 0.0


def test_clean_quarterly_keeps_rows_one_two_five(spark):
    raw = text_frame(spark, QUARTERLY_DIRTY_HEADER, QUARTERLY_DIRTY_ROWS)
    rows = clean_quarterly(raw).orderBy(S.MAKER, S.QUARTER).collect()
    assert [(r.maker, r.vehicle_type, r.year, r.quarter, r.registrations, r.qoq_growth_pct) for r in rows] == [
        ("ALPHA", "2W", 2023, 1, 100.0, None),
        ("ALPHA", "2W", 2023, 2, 150.0, 50.0),
        ("BETA", "4W", 2023, 2, -5.0, None),
    ]


def test_load_panel_prefers_precomputed_then_falls_back(spark, small_dir, tmp_path):
    quarterly = f"{small_dir}/growth_quarterly.parquet"
    wide = f"{small_dir}/registrations_wide.parquet"
    missing = str(tmp_path / "missing.parquet")
    pre = load_panel(spark, quarterly, wide)
    assert pre.count() == clean_quarterly(spark.read.parquet(quarterly)).count()
    fallback = load_panel(spark, missing, wide)
    assert fallback.where(F.col("line_no").isNotNull()).count() == 0
    assert fallback.count() == wide_to_quarterly(spark.read.parquet(wide)).count()
    with pytest.raises(PanelUnavailableError) as err:
        load_panel(spark, missing, str(tmp_path / "also-missing.parquet"))
    assert "missing.parquet" in str(err.value) and "also-missing.parquet" in str(err.value)


def test_monthly_metrics_keep_every_line(spark):
    raw = spark.createDataFrame(
        [(1, "2023-01-01", "A"), (2, "junk", "B"), (3, "", "C"), (4, None, "D")], "line_no long, date string, maker string"
    )
    out = load_monthly_metrics(raw).orderBy("line_no").collect()
    assert [r.date is not None for r in out] == [True, False, False, False]
    assert [r.maker for r in out] == ["A", "B", "C", "D"]
    assert dict(load_monthly_metrics(raw).dtypes)["date"] == "timestamp_ntz"


def test_odd_tables_ingest_clean_keys(spark, odd_dir):
    panel = wide_to_quarterly(spark.read.parquet(f"{odd_dir}/registrations_wide.parquet"))
    bad = panel.where(
        F.col(S.MAKER).isNull()
        | (F.col(S.MAKER) != F.btrim(S.MAKER))
        | (F.length(S.VEHICLE_TYPE) == 0)
        | F.col(S.YEAR).isNull()
        | F.isnan(S.REGISTRATIONS)
    )
    assert bad.count() == 0
    keys = panel.groupBy(*S.PANEL_KEYS).count().where("count > 1")
    assert keys.count() == 0


def test_ingest_job_stores_a_year_partitioned_table(spark, small_dir, tmp_path):
    import os

    from regpanel.plans.panel import wide_to_quarterly_panel

    location = str(tmp_path / "panel")
    stored = wide_to_quarterly_panel(spark, small_dir, table_location=location)
    assert stored.columns == list(S.PANEL_COLUMNS)
    assert any(name.startswith("year=") for name in os.listdir(location))
    built = wide_to_quarterly(spark.read.parquet(f"{small_dir}/registrations_wide.parquet"))
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, built.collect()))


def test_the_year_of_a_line_is_parsed_once(wide):
    from regpanel.functions.numbers import PLAIN_INT

    plan = quarterly_sums(wide)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(PLAIN_INT) == 1

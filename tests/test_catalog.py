"""The job catalog behind the command line."""

from __future__ import annotations

import pytest

from regpanel.__main__ import main
from regpanel.plans.catalog import jobs, run


def test_catalog_lists_the_jobs():
    names = jobs()
    for name in ("wide_to_quarterly_panel", "kpi_summary", "view_kpi_summaries", "export_panel_csv", "forecast_backtest"):
        assert name in names
    assert len(names) >= 65


def test_unknown_job_is_an_error(spark, small_dir):
    with pytest.raises(KeyError, match="unknown job"):
        run(spark, "no_such_job", small_dir)


def test_command_line_writes_a_result(spark, small_dir, tmp_path):
    out = str(tmp_path / "hhi")
    assert main(["run", "hhi", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1


def test_command_line_selection(spark, small_dir, tmp_path):
    out = str(tmp_path / "summary")
    sel = '{"vehicle_types": ["2W"], "maker_mode": "all", "year_from": 2020}'
    assert main(["run", "filtered_summary", small_dir, "--out", out, "--selection", sel]) == 0
    got = spark.read.parquet(out).collect()[0]
    from regpanel.operators.filters import Selection, apply_selection
    from regpanel.operators.profile import filtered_summary
    from regpanel.plans.inputs import panel

    want = filtered_summary(apply_selection(panel(spark, small_dir), Selection(vehicle_types=("2W",), maker_mode="all", year_from=2020))).collect()[0]
    assert got == want


def test_selection_only_for_filtered_jobs(spark, small_dir):
    from regpanel.operators.filters import Selection

    with pytest.raises(ValueError, match="does not take a selection"):
        run(spark, "dataset_profile", small_dir, Selection())

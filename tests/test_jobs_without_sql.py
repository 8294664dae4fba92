"""Jobs without SQL run on the odd tables and return their documented columns."""

from __future__ import annotations

from datetime import datetime

from regpanel.plans import exports, profiles

AS_OF = datetime(2026, 5, 6, 7, 8, 9)


def test_export_jobs_on_odd_tables(spark, odd_dir, tmp_path):
    lines = exports.export_panel_csv_with_metadata(spark, odd_dir, path=str(tmp_path / "c"), as_of=AS_OF)
    assert lines.columns == ["line_no", "text"] and lines.count() == 9
    m = exports.export_panel_json_with_manifest(spark, odd_dir, path=str(tmp_path / "j"), as_of=AS_OF)
    assert m.columns == ["export_date", "total_records", "total_registrations", "filters"]
    row = m.collect()[0]
    assert row.export_date == "2026-05-06T07:08:09" and row.filters.manufacturers_count == 15
    summary = {r.metric: r.value for r in exports.export_summary(spark, odd_dir, as_of=AS_OF).collect()}
    assert summary["Export Date"] == "2026-05-06 07:08:09"
    assert int(summary["Total Records"]) == row.total_records


def test_profile_jobs_on_odd_tables(spark, odd_dir):
    approx = profiles.approx_distinct_makers_by_category(spark, odd_dir)
    assert approx.columns == ["vehicle_type", "year", "approx_makers", "rows"]
    quant = profiles.approx_growth_quantiles_by_category(spark, odd_dir)
    assert quant.columns == ["vehicle_type", "growth_rows", "p50", "p90"]
    fc = profiles.registration_forecast(spark, odd_dir)
    assert fc.columns[:6] == ["maker", "vehicle_type", "year", "quarter", "year_quarter", "forecast_registrations"]
    rows = fc.collect()
    assert rows and all(r.forecast_registrations >= 0 for r in rows)
    assert len({(r.year, r.quarter) for r in rows}) == 4
    bt = profiles.forecast_backtest(spark, odd_dir)
    assert bt.columns == ["vehicle_type", "points", "mae", "naive_mae", "mape", "bias"]

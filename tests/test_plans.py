"""Plan shape: no Python evaluation, no cartesian products, pruned scans, pushed filters."""

from __future__ import annotations

import importlib
import inspect

import pytest

from regpanel.operators.filters import Selection, apply_selection
from regpanel.operators.ingest import wide_to_quarterly
from regpanel.sources.panel_store import stored_panel

LAZY_MODULES = ["panel", "growth", "market", "rankings", "compare", "reports", "views", "profiles", "domain"]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin")
# Writes a table as part of the job, so its plan is the read-back only.
WRITING = {"wide_to_quarterly_panel"}


def _jobs():
    out = []
    for name in LAZY_MODULES:
        mod = importlib.import_module(f"regpanel.plans.{name}")
        for attr, fn in vars(mod).items():
            if not inspect.isfunction(fn) or fn.__module__ != mod.__name__ or attr.startswith("_") or attr in WRITING:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                out.append((f"{name}.{attr}", fn))
    return out


JOBS = _jobs()


def _plan(df) -> str:
    return df._jdf.queryExecution().toString()


@pytest.mark.parametrize("name, job", JOBS, ids=[j[0] for j in JOBS])
def test_job_plan_has_no_python_or_cartesian_steps(spark, small_dir, name, job):
    plan = _plan(job(spark, small_dir))
    for bad in FORBIDDEN:
        assert bad not in plan, f"{name} plans {bad}"


def test_ingest_reads_only_key_and_month_columns(spark, small_dir):
    wide = spark.read.parquet(f"{small_dir}/registrations_wide.parquet")
    plan = _plan(wide_to_quarterly(wide))
    schema = plan[plan.index("ReadSchema:"):].split("\n")[0]
    for unused in ("record_id", "source_file", "exported_at", "office_code", "total"):
        assert unused not in schema
    assert "Window" in plan and plan.count("HashAggregate") >= 2


def test_year_filter_reaches_the_stored_panel_scan(spark, small_dir):
    panel = stored_panel(spark, f"{small_dir}/registrations_wide.parquet")
    plan = _plan(apply_selection(panel, Selection(maker_mode="all", year_from=2020, year_to=2022)))
    pushed = [line for line in plan.split("\n") if "PushedFilters" in line]
    assert any("year" in line for line in pushed)

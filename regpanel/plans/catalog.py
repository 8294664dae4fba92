"""Every job by name, for the command line."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_MODULES = (
    "panel",
    "growth",
    "market",
    "rankings",
    "compare",
    "reports",
    "views",
    "exports",
    "profiles",
    "incremental",
    "domain",
    "quality",
    "arrivals",
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Job name -> function taking ``(spark, tables_dir)``, from every job module."""
    found: dict[str, Callable[..., DataFrame]] = {}
    for name in _MODULES:
        mod = importlib.import_module(f"regpanel.plans.{name}")
        for attr, fn in vars(mod).items():
            if attr.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != mod.__name__:
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]:
                found[attr] = fn
    return dict(sorted(found.items()))


def run(spark: SparkSession, job: str, tables_dir: str, selection=None) -> DataFrame:
    """Runs one job by name; ``selection`` applies to jobs over the filtered panel."""
    table = jobs()
    if job not in table:
        raise KeyError(f"unknown job {job!r}; known jobs: {', '.join(table)}")
    fn = table[job]
    if selection is None:
        return fn(spark, tables_dir)
    if "selection" not in inspect.signature(fn).parameters:
        raise ValueError(f"job {job!r} does not take a selection")
    return fn(spark, tables_dir, selection=selection)

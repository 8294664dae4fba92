"""Every job that carries DuckDB SQL gives the same rows as that SQL on the odd tables
(nulls, repeated rows, repeated keys) and on the smallest scale."""

from __future__ import annotations

import importlib
import math

import duckdb
import pandas as pd
import pytest

MODULES = ["panel", "growth", "market", "rankings", "compare", "reports", "views", "exports", "incremental", "domain", "quality", "arrivals"]
TABLES = ("registrations_wide", "growth_quarterly", "growth_monthly", "filter_views", "office_register")


def _pairs():
    out = []
    for mod_name in MODULES:
        mod = importlib.import_module(f"regpanel.plans.{mod_name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(mod, attr[: -len("_SQL")].lower(), None)
                if callable(fn):
                    out.append((f"{mod_name}.{fn.__name__}", fn, getattr(mod, attr)))
    return out


PAIRS = _pairs()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "item") and not isinstance(v, (list, tuple, dict)):
        v = v.item()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _rows(df: pd.DataFrame):
    return sorted((tuple(_norm(x) for x in r) for r in df.itertuples(index=False)), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def duck(odd_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{odd_dir}/{t}.parquet')")
    return con


def test_every_sql_job_is_checked():
    assert len(PAIRS) >= 55


@pytest.mark.parametrize("name, job, sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_sql_on_odd_tables(spark, duck, odd_dir, tmp_path, name, job, sql):
    kwargs = {}
    if name == "incremental.incremental_panel_merge":
        kwargs["store_location"] = str(tmp_path / "store")
    got = job(spark, odd_dir, **kwargs).toPandas()
    expected = duck.execute(sql).df()
    assert list(got.columns) == list(expected.columns)
    assert _rows(got) == _rows(expected)

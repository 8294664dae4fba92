"""The headline KPI row on random panels, against a direct Python computation."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from regpanel.operators.reports import kpi_summary
from tests.fixtures import panel_frame

rows = st.lists(
    st.tuples(
        st.sampled_from(["A", "B", "C", "D"]),
        st.sampled_from(["2W", "4W", "LMV"]),
        st.integers(2020, 2024),
        st.integers(1, 4),
        st.sampled_from([0, 5, 10, 12.5, 40, 100]),
        st.one_of(st.none(), st.sampled_from([-50.0, 0.0, 25.0, 80.0])),
    ),
    min_size=1,
    max_size=30,
    unique_by=lambda r: r[:4],
)


def _leader(rs, idx):
    vol = {}
    for r in rs:
        vol[r[idx]] = vol.get(r[idx], 0.0) + r[4]
    name, v = sorted(vol.items(), key=lambda kv: (-kv[1], kv[0]))[0]
    return name, v


def direct(rs):
    total = sum(r[4] for r in rs)
    trunc = math.trunc(total)
    latest = max(r[2] for r in rs)
    by_year = {}
    for r in rs:
        by_year[r[2]] = by_year.get(r[2], 0.0) + r[4]
    prev = by_year.get(latest - 1)
    yoy = None if prev is None else (0.0 if prev <= 0 else (by_year[latest] - prev) / prev * 100)
    cat, cv = _leader(rs, 1)
    mk, mv = _leader(rs, 0)
    share = (lambda v: None if trunc == 0 else math.trunc(v) / trunc * 100)
    growth = [r[5] for r in rs if r[5] is not None]
    avg = sum(growth) / len(growth) if growth else None
    direction = None if avg is None else ("up" if avg > 0 else "down" if avg < 0 else "flat")
    quarters = len({(r[2], r[3]) for r in rs})
    return (trunc, latest, yoy, cat, share(cv), mk, share(mv), avg, direction, quarters)


def _close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and abs(a - b) < 1e-9 * max(1.0, abs(b))
    return a == b


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rs=rows)
def test_kpi_matches_direct_computation(spark, rs):
    got = tuple(kpi_summary(panel_frame(spark, rs)).collect()[0])
    want = direct(rs)
    assert all(_close(a, b) for a, b in zip(got, want)), (got, want)

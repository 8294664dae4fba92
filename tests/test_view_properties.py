"""Saved views on random panels and random views, against a plain Python evaluation."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from regpanel.operators.views import view_filtered_summaries
from tests.fixtures import panel_frame

MAKERS = [f"M{i:02d}" for i in range(20)]
TYPES = ["2W", "3W", "4W"]
VIEWS_DDL = (
    "view_id bigint, vehicle_types array<string>, year_from int, year_to int, maker_mode string, "
    "makers array<string>, min_registrations double, growth_lo double, growth_hi double"
)

panel_rows = st.lists(
    st.tuples(
        st.sampled_from(MAKERS),
        st.sampled_from(TYPES),
        st.integers(2019, 2023),
        st.integers(1, 4),
        st.integers(-20, 500),
        st.one_of(st.none(), st.integers(-100, 200)),
    ),
    min_size=1,
    max_size=40,
    unique_by=lambda r: r[:4],
)
views = st.lists(
    st.tuples(
        st.one_of(st.none(), st.lists(st.sampled_from(TYPES + ["BUS"]), max_size=3)),
        st.one_of(st.none(), st.integers(2019, 2023)),
        st.one_of(st.none(), st.integers(2019, 2023)),
        st.sampled_from(["top15", "all", "custom"]),
        st.one_of(st.none(), st.lists(st.sampled_from(MAKERS + ["NOBODY"]), max_size=4)),
        st.sampled_from([0.0, 100.0, 250.0]),
        st.one_of(st.none(), st.sampled_from([-50.0, 0.0])),
        st.one_of(st.none(), st.sampled_from([50.0, 100.0])),
    ),
    min_size=1,
    max_size=5,
)


def _ranked(rows, n):
    volume = {}
    for m, *_rest in rows:
        volume[m] = volume.get(m, 0) + _rest[3]
    return [m for m, _ in sorted(volume.items(), key=lambda kv: (-kv[1], kv[0]))[:n]]


def _expected(rows, view):
    types, lo_year, hi_year, mode, makers, minimum, glo, ghi = view
    if mode == "all":
        allowed = None
    elif mode == "top15":
        allowed = set(_ranked(rows, 15))
    else:
        allowed = set(makers) if makers else set(_ranked(rows, 10))
    picked = []
    for m, t, y, q, r, g in rows:
        if types is not None and t not in types:
            continue
        if (lo_year is not None and y < lo_year) or (hi_year is not None and y > hi_year):
            continue
        if allowed is not None and m not in allowed:
            continue
        if r < minimum:
            continue
        if glo is not None and ghi is not None and g is not None and not (glo <= g <= ghi):
            continue
        picked.append((m, t, y, q, r))
    volume = float(sum(p[4] for p in picked)) if picked else None
    return (len(picked), len({p[0] for p in picked}), len({p[1] for p in picked}), len({(p[2], p[3]) for p in picked}), volume)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=panel_rows, vs=views)
def test_views_match_direct_evaluation(spark, rows, vs):
    panel = panel_frame(spark, rows)
    frame = spark.createDataFrame([(i, *v) for i, v in enumerate(vs)], VIEWS_DDL)
    got = {r.view_id: (r.records, r.makers, r.categories, r.quarters, r.volume) for r in view_filtered_summaries(panel, frame).collect()}
    assert got == {i: _expected(rows, v) for i, v in enumerate(vs)}

"""Properties on random wide exports, checked against a direct Python computation."""

from __future__ import annotations

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from regpanel import schema as S
from regpanel.operators.ingest import wide_to_quarterly
from regpanel.operators.market import hhi, maker_share
from tests.fixtures import text_frame

MONTHS = [m.upper() for m in S.MONTHS]
PLAIN = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")

# Made-up cell texts: clean counts, separators, quotes, tokens and junk.
cells = st.one_of(
    st.integers(min_value=-50, max_value=5000).map(str),
    st.sampled_from(["", "NA", "n/a", "-", "inf", "nan", "1d", "1,234", "'12'", '"7"', "1 5", "2.5", "1e2", "abc", None]),
)
makers = st.sampled_from(["ALPHA", " ALPHA", "BETA\t", "Beta", "GAMMA", "", None])
types = st.sampled_from(["2W", "4W", " 2W", "LMV", None])
years = st.sampled_from(["2021", "2022", "2022.0", " 2023 ", "2.021e3", "2021.5", "unknown", "", None])
lines = st.lists(st.tuples(makers, types, years, st.lists(cells, min_size=12, max_size=12)), min_size=1, max_size=25)

WS = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000"


def _cell(v):
    if v is None:
        return 0.0
    t = v.replace(",", "").replace(" ", "").replace("'", "").replace('"', "")
    return float(t) if PLAIN.match(t) else 0.0


def _year(v):
    if v is None:
        return None
    t = v.strip(WS)
    if not PLAIN.match(t):
        return None
    x = float(t)
    return int(x) if x == int(x) and abs(x) < 2**31 else None


def direct_panel(rows):
    sums = {}
    for maker, vtype, year, cs in rows:
        m = maker.strip(WS) if maker is not None else None
        t = vtype.strip(WS) if vtype is not None else None
        y = _year(year)
        if not m or not t or y is None:
            continue
        for i, c in enumerate(cs):
            key = (m, t, y, i // 3 + 1)
            sums[key] = sums.get(key, 0.0) + _cell(c)
    out = {}
    for m, t in {(k[0], k[1]) for k in sums}:
        prev = None
        for key in sorted(k for k in sums if k[:2] == (m, t)):
            reg = sums[key]
            growth = (reg - prev) / prev * 100 if prev is not None and prev > 0 else None
            out[key] = (reg, prev, growth)
            prev = reg
    return out


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=lines)
def test_panel_matches_direct_computation(spark, rows):
    frame = text_frame(spark, ["maker", "vehicle_type", "year", *MONTHS], [[m, t, y, *c] for m, t, y, c in rows])
    got = {
        (r.maker, r.vehicle_type, r.year, r.quarter): (r.registrations, r.registrations_last_quarter, r.qoq_growth_pct)
        for r in wide_to_quarterly(frame.repartition(3)).collect()
    }
    want = direct_panel(rows)
    assert set(got) == set(want)
    for k in want:
        assert all(_close(a, b) for a, b in zip(got[k], want[k])), k


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=lines)
def test_shares_and_hhi_bounds(spark, rows):
    frame = text_frame(spark, ["maker", "vehicle_type", "year", *MONTHS], [[m, t, y, *c] for m, t, y, c in rows])
    panel = wide_to_quarterly(frame).where("registrations >= 0")
    volumes = {r.maker: r.volume for r in maker_share(panel).collect()}
    total = sum(volumes.values())
    if not volumes or total <= 0:
        return
    shares = [r.share_pct for r in maker_share(panel).collect()]
    assert sum(shares) == pytest.approx(100.0)
    h = hhi(panel).collect()[0].hhi
    assert 10000 / len(volumes) - 1e-6 <= h <= 10000 + 1e-6

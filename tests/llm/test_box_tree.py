"""Hard negatives against a comparison of all rows. All vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest

from regpanel.llm import box_tree
from regpanel.llm.box_tree import BoxTree, Wanted, mine_hard_negatives, tile_order

SCHEMA = "vec_id long, label int, embedding array<float>, anchor string"


def slow_negatives(rows: list[tuple], anchors: set[int], positives: int, negatives: int) -> set[tuple]:
    whole = lambda v: v is not None and all(x is not None and np.isfinite(x) for x in v)
    width = max(len(v) for _, _, v, _ in rows if v)
    used = [(i, label, np.floor(256 * np.pad(np.array(v, np.float32).astype(float), (0, width - len(v)))))
            for i, label, v, _ in rows if i is not None and label is not None and whole(v)]
    found = set()
    for anchor, own, vector in used:
        if anchor not in anchors:
            continue
        scored = sorted((-int(v @ vector), i, label) for i, label, v in used if i != anchor)
        for score, positive, _ in [row for row in scored if row[2] == own][:positives]:
            fits = [(s, i) for s, i, label in scored if label != own and 30 * score >= 100 * s >= 90 * score]
            found |= {(anchor, positive, n, i, -score, -s) for n, (s, i) in enumerate(fits[:negatives], 1)}
    return found


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    source = np.random.default_rng(5)
    centres = source.normal(size=(6, 5))
    made = [(i, int(i % 4), (centres[i % 6] + source.normal(size=5) / 3).tolist(), None) for i in range(400)]
    same = [(500 + i, i % 2, [0.5, 0.25, 0.5, 0.5, 1.0], "x") for i in range(40)]
    odd = [(900, None, [1.0] * 5, None), (901, 1, None, None), (902, 1, [1.0, None], None), (903, 1, [float("nan")] * 5, None),
           (904, 1, [2.0, 1.0], None), (None, 1, [1.0] * 5, None), (905, 2, [0.0] * 5, None), (906, 2, [], None)]
    return made + same + odd


@pytest.mark.parametrize("sizes", [(512, 16, 65_536, 20_000), (8, 2, 60, 7)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, rows, sizes):
    for name, size in zip(("LEAF_ROWS", "FAN_OUT", "TREE_ROWS", "ANCHORS_PER_PASS"), sizes):
        monkeypatch.setattr(box_tree, name, size)
    table = spark.createDataFrame(rows, SCHEMA)
    anchors = table.filter("vec_id % 25 = 0 OR vec_id > 899")
    wanted = {row.vec_id for row in anchors.collect()}
    found = mine_hard_negatives(table, anchors.union(anchors), positives=3, negatives=4).collect()
    assert len(found) == len(set(found))
    assert {tuple(row) for row in found} == slow_negatives(rows, wanted, 3, 4)


def test_tables_without_usable_rows(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    assert mine_hard_negatives(table.limit(0), table.limit(0)).count() == 0
    assert mine_hard_negatives(table, table.limit(0)).count() == 0
    assert mine_hard_negatives(table.filter("vec_id in (900, 901, 906)"), table.filter("vec_id in (900, 906)")).count() == 0


def test_boxes_out_of_range_stay_closed():
    data = np.random.default_rng(1).normal(size=(5_000, 3))
    data = data[tile_order(data, 64)]
    tree = BoxTree(np.arange(5_000), np.zeros(5_000, int), data)
    vector = np.array([[3.0, -1.0, 0.5]])
    ranges = [(low[0], high[0]) for low, high in tree.score_ranges(vector)]
    scores = tree.data @ vector[0]
    starts = np.arange(0, 5_000, box_tree.LEAF_ROWS)
    assert (np.maximum.reduceat(scores, starts) <= ranges[0][1] + 1e-9).all()
    assert (np.minimum.reduceat(scores, starts) >= ranges[0][0] - 1e-9).all()
    wanted = Wanted(True, 5)
    tree.search(-1, 0, vector[0], ranges, [wanted])
    assert [-score for score, _ in wanted.best] == sorted(scores, reverse=True)[:5]

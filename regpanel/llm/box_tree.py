"""Hard negatives for anchor vectors, found in packed trees of bounding boxes."""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regpanel.llm.arrow import map_rows
from regpanel.storage import fresh_location, materialize

#: Rows of a leaf, boxes under one parent, and rows of the largest tree that a task holds.
LEAF_ROWS, FAN_OUT, TREE_ROWS = 512, 16, 65_536
#: Coordinates by which rows are dealt into tiles.
TILED_COORDINATES = 3
#: Anchors that are searched at once; so many vectors are broadcast.
ANCHORS_PER_PASS = 20_000


def tile_order(data: np.ndarray, leaf_rows: int = LEAF_ROWS) -> np.ndarray:
    """Row numbers in which every ``leaf_rows`` rows in turn form a tile (sort-tile-recursive packing).

    The rows are sorted by their most varied coordinate and cut into slabs, and every slab
    by the next coordinate.
    """
    slabs = [np.arange(len(data))]
    coordinates = np.argsort(-data.var(axis=0))[:TILED_COORDINATES]
    for left, coordinate in zip(range(len(coordinates), 0, -1), coordinates):
        cut = []
        for slab in slabs:
            leaves = -(-len(slab) // leaf_rows)
            size = leaf_rows * -(-leaves // max(1, round(leaves ** (1 / left))))
            ordered = slab[np.argsort(data[slab, coordinate], kind="stable")]
            cut += [ordered[at : at + size] for at in range(0, len(slab), size)]
        slabs = cut
    return np.concatenate(slabs)


@dataclass
class Wanted:
    """The best ``k`` rows of a score range that share the anchor's label or, with ``same`` false, do not."""

    same: bool
    k: int
    low: float = -np.inf
    high: float = np.inf
    best: list[tuple[float, int]] = field(default_factory=list)  # (-score, vec_id), best first

    def least(self) -> float:
        """The lowest score that can still matter."""
        return max(self.low, -self.best[-1][0]) if len(self.best) == self.k else self.low


class BoxTree:
    """Rows in leaves of near rows, under levels of minimum bounding boxes."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, data: np.ndarray):
        order = tile_order(data)
        self.ids, self.labels, self.data = ids[order], labels[order], data[order]
        starts = np.arange(0, len(data), LEAF_ROWS)
        self.levels = [(np.minimum.reduceat(self.data, starts), np.maximum.reduceat(self.data, starts))]
        while len(self.levels[-1][0]) > FAN_OUT:
            starts = np.arange(0, len(self.levels[-1][0]), FAN_OUT)
            lowest, highest = self.levels[-1]
            self.levels.append((np.minimum.reduceat(lowest, starts), np.maximum.reduceat(highest, starts)))

    def score_ranges(self, anchors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per level the lowest and highest inner product that any row of a box can have with each anchor.

        Every coordinate adds an interval: its smallest and largest value in the box times the anchor's.
        """
        up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
        return [(up @ low.T + down @ high.T, up @ high.T + down @ low.T) for low, high in self.levels]

    def search(self, anchor_id: int, label: int, vector: np.ndarray, ranges: list[tuple], wanted: list[Wanted]) -> None:
        """Adds this tree's rows to ``wanted``; ``ranges`` holds the anchor's score range per level and box.

        Boxes are opened from the highest possible score down. A box is left out if every wanted
        range lies outside its scores or has k better rows already; equal scores still count.
        """
        queue: list[tuple[float, int, int]] = []

        def enter(level: int, first: int, end: int) -> None:
            low, high = ranges[level]
            for box in range(first, min(end, len(high))):
                if any(high[box] >= w.least() and low[box] <= w.high for w in wanted):
                    heapq.heappush(queue, (-high[box], level, box))

        enter(len(self.levels) - 1, 0, FAN_OUT)
        while queue:
            top, level, box = heapq.heappop(queue)
            open_for = [w for w in wanted if -top >= w.least() and ranges[level][0][box] <= w.high]
            if not open_for:
                continue
            if level:
                enter(level - 1, box * FAN_OUT, (box + 1) * FAN_OUT)
                continue
            rows = slice(box * LEAF_ROWS, (box + 1) * LEAF_ROWS)
            scores, ids, same = self.data[rows] @ vector, self.ids[rows], self.labels[rows] == label
            for w in open_for:
                fits = (scores >= w.least()) & (scores <= w.high) & (same if w.same else ~same)
                found = [(-s, i) for s, i in zip(scores[fits].tolist(), ids[fits].tolist()) if i != anchor_id]
                if found:
                    w.best = heapq.nsmallest(w.k, w.best + found)


def labelled_points(embeddings: DataFrame, scale: float) -> DataFrame:
    """``vec_id``, ``label`` and ``vector``, every component x as floor(scale * x).

    Rows without an id or a label take no part, nor do those whose embedding is null or has a
    null or non-finite component.
    """
    whole = "vec_id IS NOT NULL AND label IS NOT NULL AND forall(embedding, x -> " \
        "x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    rows = embeddings.select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>")
    )
    whole_number = lambda x: F.floor(x * F.lit(float(scale))).cast("double")
    return rows.filter(whole).select("vec_id", "label", F.transform("embedding", whole_number).alias("vector"))


def _vectors(column: pa.Array, width: int) -> np.ndarray:
    """An Arrow column of equally long lists as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _search_all(points: DataFrame, width: int, anchors: list, wishes: Callable[[int], list[Wanted]]) -> DataFrame:
    """Per task, anchor and wish the best rows: ``anchor`` and ``wish`` number them from 0."""
    vectors = np.array([row.vector for row in anchors], float).reshape(-1, width)
    shared = points.sparkSession.sparkContext.broadcast(
        ([row.vec_id for row in anchors], [row.label for row in anchors], vectors)
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        ids, labels, asked = shared.value
        wanted = [wishes(number) for number in range(len(ids))]
        for held in _gathered(batches):
            columns = [held.column(name).to_numpy() for name in ("vec_id", "label")]
            tree = BoxTree(*columns, _vectors(held.column("vector").combine_chunks(), width))
            for at in range(0, len(ids), 256):
                ranges = tree.score_ranges(asked[at : at + 256])
                for number in range(at, min(at + 256, len(ids))):
                    own = [(low[number - at], high[number - at]) for low, high in ranges]
                    tree.search(ids[number], labels[number], asked[number], own, wanted[number])
        for number, wishes_of in enumerate(wanted):
            for wish, w in enumerate(wishes_of):
                yield from ((number, wish, vec_id, int(-score)) for score, vec_id in w.best)

    return map_rows(points, search, "anchor int, wish int, vec_id long, score long")


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of a task in tables of at most about ``TREE_ROWS`` rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= TREE_ROWS:
            yield pa.Table.from_batches(held)
            held = []
    if any(b.num_rows for b in held):
        yield pa.Table.from_batches(held)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """The k best rows per anchor and wish over all tasks, with their ``rank``."""
    best = Window.partitionBy("anchor", "wish").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)


def mine_hard_negatives(
    embeddings: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 10,
    least_percent: int = 30,
    most_percent: int = 90,
    scale: float = 256,
) -> DataFrame:
    """Rows of other labels that score high for an anchor, but clearly lower than a positive of it.

    Both inputs have ``vec_id``, ``label`` and ``embedding``. Components are scaled and rounded
    down, so that scores (inner products with the anchor) are exact integers. Higher scores come
    first, ties by smaller vec_id. An anchor's positives are its first ``positives`` rows of the
    same label, rows of its own vec_id left out. For each of them the result has the first
    ``negatives`` rows of another label that score from ``least_percent`` to ``most_percent`` of
    the positive: ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows without an id, a label or a whole embedding take no part; missing trailing components
    count as 0. A repeated anchor is asked once; repeated rows are rows of their own. Other
    columns are ignored.

    Rows are dealt to tasks by ranges of their first component and vec_id, so copies of one
    vector spread. Every task packs its rows into trees of bounding boxes and searches them for
    all anchors, of which a bounded number is broadcast at a time.
    """
    spark = embeddings.sparkSession
    points, asked = labelled_points(embeddings, scale), labelled_points(anchors, scale)
    asked = materialize(asked.groupBy("vec_id").agg(F.min_by(F.struct("label", "vector"), F.struct("label", "vector")).alias("p")).select("vec_id", "p.*"), "anchors")
    width = max((x.agg(F.max(F.size("vector"))).first()[0] or 0) for x in (points, asked))
    filled = F.expr(f"concat(vector, array_repeat(0D, {width} - size(vector)))").alias("vector")
    points = materialize(
        points.select("vec_id", "label", filled).repartitionByRange(F.element_at("vector", 1), "vec_id")
        if width else points.limit(0), "labelled-points"
    )
    passes = -(-asked.count() // ANCHORS_PER_PASS)
    results = fresh_location(spark, "hard-negatives")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    for part in range(passes if width else 0):
        mine = F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == part
        block = asked.filter(mine).select("vec_id", "label", filled).collect()
        near = [[] for _ in block]
        found = _search_all(points, width, block, lambda number: [Wanted(True, positives)])
        for row in _ranked(found, positives).collect():
            near[row.anchor].append((row.rank, row.vec_id, row.score))
        near = [sorted(rows) for rows in near]

        def between(number: int, near=near) -> list[Wanted]:
            # whole scores within the range of percents
            limits = [(-(-least_percent * score // 100), most_percent * score // 100) for _, _, score in near[number]]
            return [Wanted(False, negatives, low, high) for low, high in limits]

        pairs = [
            (number, wish, row.vec_id, vec_id, score)
            for number, row in enumerate(block) for wish, (_, vec_id, score) in enumerate(near[number])
        ]
        pairs = spark.createDataFrame(pairs, "anchor int, wish int, anchor_id long, positive_id long, positive_score long")
        ranked = _ranked(_search_all(points, width, block, between), negatives).join(F.broadcast(pairs), ["anchor", "wish"])
        ranked.select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score"),
        ).write.mode("append").parquet(results)
    return spark.read.schema(schema).parquet(results) if passes and width else spark.createDataFrame([], schema)

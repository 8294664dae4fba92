"""Exact nearest vectors of many queries by a Voronoi partition around pivots."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regpanel.llm.arrow import map_rows
from regpanel.storage import materialize

#: Queries of a group and data rows of a chunk that one task compares.
GROUP_QUERIES, CHUNK_ROWS = 4_096, 100_000
#: Packed components: as they are computed, and as whole numbers that fit two bytes are sent.
EXACT, NARROW = "<f8", "<i2"
VECTOR_SCHEMA = "vec_id long, vector binary"


def scaled_vectors(embeddings: DataFrame, scale: float) -> DataFrame:
    """``vec_id`` and ``vector``: every component x as floor(scale * x), packed as doubles.

    Rows whose embedding is null or has a null or non-finite component are left out.
    """
    whole = F.expr("forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).filter(whole)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                yield vec_id, np.floor(scale * np.array(vector, "<f8")).tobytes()

    return map_rows(rows, pack, VECTOR_SCHEMA)


def _matrix(vectors: list[bytes], width: int, kind: str = EXACT) -> np.ndarray:
    """The vectors as rows; shorter ones are filled up with zeros."""
    size = np.dtype(kind).itemsize * width
    packed = b"".join(v if len(v) == size else v.ljust(size, b"\0") for v in vectors)
    return np.frombuffer(packed, kind).reshape(len(vectors), width).astype(EXACT, copy=False)


class Pivots:
    """Pivots in a space where a larger inner product means a smaller distance.

    A data vector gets one more component that brings all of them to the same length; a
    query gets 0 there. Squared distances are then a constant minus twice the product.
    """

    def __init__(self, vectors: list[bytes], width: int, longest: float):
        self.width, self.longest = width, longest
        self.points = self.lifted(_matrix(vectors, width), data=True)
        self.apart = self._distances(self.points)

    def lifted(self, matrix: np.ndarray, data: bool) -> np.ndarray:
        rest = np.maximum(self.longest - (matrix**2).sum(axis=1), 0) if data else np.zeros(len(matrix))
        return np.column_stack([matrix, np.sqrt(rest)])

    def _distances(self, points: np.ndarray) -> np.ndarray:
        squares = (points**2).sum(axis=1)[:, None] + (self.points**2).sum(axis=1) - 2 * points @ self.points.T
        return np.sqrt(np.maximum(squares, 0))

    def distances(self, vectors: list[bytes], data: bool) -> np.ndarray:
        """Distance of every vector to every pivot."""
        return self._distances(self.lifted(_matrix(vectors, self.width), data))


def best_matches(queries: pa.Table, rows: pa.Table, width: int, k: int, kind: str) -> Iterator[tuple[int, int, int]]:
    """(query id, vec_id, score) of the k best rows per query, ties to the smaller vec_id."""
    rows = rows.sort_by("vec_id")
    ids, data = rows["vec_id"].to_numpy(), _matrix(rows["vector"].to_pylist(), width, kind)
    asked, points = queries["vec_id"].to_numpy(), _matrix(queries["vector"].to_pylist(), width, kind)
    for at in range(0, len(asked), 256):
        scores = points[at : at + 256] @ data.T
        for query, score in zip(asked[at : at + 256].tolist(), scores):
            score[ids == query] = -np.inf
            if len(score) > k:
                least = np.partition(score, len(score) - k)[len(score) - k]
                better, equal = np.flatnonzero(score > least), np.flatnonzero(score == least)
                best = np.concatenate([better, equal[: k - len(better)]])
            else:
                best = np.arange(len(score))
            yield from ((query, int(ids[i]), int(score[i])) for i in best if score[i] > -np.inf)


def nearest_vectors(
    embeddings: DataFrame, queries: DataFrame, k: int = 5, scale: float = 256, pivots: int = 64
) -> DataFrame:
    """The k rows of ``embeddings`` with the largest inner product for every query row.

    Both inputs have ``vec_id`` and ``embedding``. Components are scaled and rounded down to
    integers first, so scores are exact integers (components up to 2**22 in size). The result
    has ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller
    vec_id, and a row never matches a query of its own vec_id. Vectors that are null or hold
    null or non-finite components take no part, neither do rows without a vec_id; missing
    trailing components count as 0. A repeated query row is asked once, while repeated data rows
    are matches of their own. Other columns are ignored.

    Pivots are a sample of the data (``pivots`` rows). Every data row and query belongs to
    its nearest pivot. A summary of each cell (the k + 1 vec_ids closest to the pivot) bounds
    how far a query's k-th match can be, its own vec_id left out, and a data row is sent only
    to the groups of queries that it could reach within their bounds. Groups have a bounded size, and so
    have the chunks that the rows of a group are dealt into; a cell with many rows, or many copies of one
    vector, spreads over many tasks. Queries go only to the chunks of their own group.
    """
    context = embeddings.sparkSession.sparkContext
    data = materialize(scaled_vectors(embeddings, scale).filter("vec_id IS NOT NULL"), "vectors")
    asked = scaled_vectors(queries, scale).filter("vec_id IS NOT NULL").distinct()
    asked = materialize(asked, "vector-queries")
    width = max((x.agg(F.max(F.length("vector"))).first()[0] or 0) // 8 for x in (data, asked))

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            matrix = _matrix(batch.column(0).to_pylist(), width)
            yield float((matrix**2).sum(axis=1).max(initial=0)), float(np.abs(matrix).max(initial=0))

    measured = map_rows(data.union(asked).select("vector"), lengths, "square double, component double")
    longest, largest = measured.agg(F.max("square"), F.max("component")).first()
    kind = NARROW if (largest or 0) < 1 << 15 else EXACT
    sent = lambda vector: np.frombuffer(vector, EXACT).astype(kind).tobytes()
    sample = data.orderBy(F.xxhash64("vector"), "vec_id").limit(pivots).select("vector").distinct().collect()
    if not sample:
        return asked.selectExpr("vec_id AS query_id", "1 AS rank", "vec_id", "0L AS score").limit(0)
    space = context.broadcast(Pivots([bytes(row.vector) for row in sample], width, longest))
    cells = len(sample)

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        near = [(np.array([]), np.array([], int))] * cells
        for batch in batches:
            ids = batch.column(0).to_numpy()
            distances = space.value.distances(batch.column(1).to_pylist(), data=True)
            own = distances.argmin(axis=1)
            for cell in np.unique(own):
                here = np.concatenate([near[cell][0], distances[own == cell, cell]])
                here_ids = np.concatenate([near[cell][1], ids[own == cell]])
                order = np.argsort(here, kind="stable")
                first = np.sort(np.unique(here_ids[order], return_index=True)[1])[: k + 1]
                near[cell] = here[order[first]], here_ids[order[first]]
        yield from ((cell, int(i), float(d)) for cell, part in enumerate(near) for d, i in zip(*part))

    # k + 1 vec_ids per cell and task; the window keeps the k + 1 closest of each cell
    order = Window.partitionBy("cell").orderBy("distance", "vec_id")
    summary = map_rows(data, summaries, "cell int, vec_id long, distance double")
    summary = summary.groupBy("cell", "vec_id").agg(F.min("distance").alias("distance"))
    near = summary.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= k + 1).collect()
    near_cell, near_distance = np.array([r.cell for r in near], int), np.array([r.distance for r in near])
    near_id = np.array([r.vec_id for r in near], int)

    def bounds(ids: np.ndarray, vectors: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Distances to the pivots, and how far each query's k-th match can be at most."""
        distances = space.value.distances(vectors, data=False)
        if len(near) < k:
            return distances, np.full(len(vectors), np.inf)
        reach = np.where(near_id == ids[:, None], np.inf, distances[:, near_cell] + near_distance)
        return distances, np.partition(reach, k - 1, axis=1)[:, k - 1] * (1 + 1e-9) + 1e-3

    def cell_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from ((int(c),) for c in space.value.distances(batch.column(0).to_pylist(), data=False).argmin(axis=1))

    sizes = dict(map(tuple, map_rows(asked.select("vector"), cell_sizes, "cell int").groupBy("cell").count().collect()))
    first_group, parts, group, filled = {}, {}, -1, GROUP_QUERIES
    for cell, size in sorted(sizes.items()):  # small cells share a group, large ones get several
        parts[cell] = -(-size // GROUP_QUERIES)
        if filled + size > GROUP_QUERIES:
            group, filled = group + 1, 0
        first_group[cell] = group
        group += parts[cell] - 1
        filled += size

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            vectors = batch.column(1).to_pylist()
            distances, reach = bounds(batch.column(0).to_numpy(), vectors)
            for vec_id, vector, d, r in zip(batch.column(0).to_pylist(), vectors, distances, reach):
                cell = int(d.argmin())
                # a match in another cell lies beyond the plane between the two pivots
                apart = np.maximum(space.value.apart[cell], 1e-9)
                reachable = (d**2 - d[cell] ** 2) / (2 * apart) <= r
                low, high = np.where(reachable, d - r, np.inf), np.where(reachable, d + r, -np.inf)
                yield first_group[cell] + vec_id % parts[cell], vec_id, sent(vector), low.tolist(), high.tolist()

    grouped_schema = "group int, vec_id long, vector binary, low array<double>, high array<double>"
    members = materialize(map_rows(asked, grouped, grouped_schema), "vector-query-groups")
    by_cell = F.posexplode(F.arrays_zip("low", "high")).alias("cell", "r")
    ranges = members.select(F.col("group").alias("reached"), by_cell).groupBy("reached", "cell")
    ranges = ranges.agg(F.min("r.low").alias("low"), F.max("r.high").alias("high")).filter("low <= high")

    def homes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            vectors = batch.column(1).to_pylist()
            distances = space.value.distances(vectors, data=True)
            for vec_id, vector, d in zip(batch.column(0).to_pylist(), vectors, distances):
                yield int(d.argmin()), float(d.min()), vec_id, sent(vector)

    placed = materialize(map_rows(data, homes, "cell int, distance double, vec_id long, vector binary"), "vector-cells")
    within = F.col("distance").between(F.col("low"), F.col("high"))
    reached = placed.join(ranges, "cell").filter(within)
    chunks = reached.groupBy(F.col("reached").alias("group")).agg(F.ceil(F.count("*") / CHUNK_ROWS).alias("chunks"))
    chunks = materialize(chunks, "vector-chunks")
    chunk = F.pmod(F.xxhash64("vec_id"), F.col("chunks")).alias("chunk")
    reached = reached.withColumnRenamed("reached", "group").join(chunks, "group").select("group", chunk, "vec_id", "vector")
    every_chunk = F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)).alias("chunk")
    spread = members.join(chunks, "group").select("group", every_chunk, "vec_id", "vector")

    def compare(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = list(best_matches(queries, rows, width, k, kind)) if queries.num_rows and rows.num_rows else []
        columns = list(zip(*found)) or [[], [], []]
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "vec_id", "score"), columns)})

    keys = ["group", "chunk"]
    matches = spread.groupBy(*keys).cogroup(reached.groupBy(*keys))
    matches = matches.applyInArrow(compare, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = matches.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")

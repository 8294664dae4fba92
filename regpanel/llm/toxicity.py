"""Toxicity categories of documents by a chain of linear classifiers."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regpanel.llm.arrow import map_rows

#: Hash buckets of word features; each has one feature for 1, 2 and 3 or more occurrences.
BUCKETS, LEVELS = 1 << 20, 3
#: Word starts (in UTF-8 bytes) that are features of their own, next to whole words.
STARTS = (4, 6, 8)
WORD = re.compile(r"[^\W_]+")
FOLDS = 4


def features(text: str) -> np.ndarray:
    """Sorted feature numbers of a text: its words and word starts, and whether they recur."""
    counts: Counter = Counter()
    for word, n in Counter(WORD.findall(text.lower())).items():
        spelled = word.encode()
        counts[spelled] += n
        for length in STARTS:
            if len(spelled) >= length:
                counts[spelled[:length] + b"*"] += n
    found = {LEVELS * (crc32(key) % BUCKETS) + level for key, n in counts.items() for level in range(min(n, LEVELS))}
    return np.array(sorted(found), "<i4")


class LinearModel:
    """Logistic regression on the features that tell the classes apart best."""

    def __init__(
        self, rows: list[np.ndarray], earlier: np.ndarray, target: np.ndarray, kept: int = 2_000, steps: int = 200
    ):
        flat = np.concatenate([np.array([], "<i4"), *rows])
        owner = np.repeat(np.arange(len(rows)), [len(row) for row in rows])
        size, positives = BUCKETS * LEVELS, target.sum()
        seen = np.bincount(flat, minlength=size)
        hits = np.bincount(flat, weights=target[owner], minlength=size)
        rate = positives / max(len(rows), 1)
        gain = np.where(seen >= 3, (hits - seen * rate) ** 2 / np.maximum(seen * rate * (1 - rate), 1e-9), 0)
        self.kept = np.sort(np.argsort(-gain, kind="stable")[:kept])
        self.weights = np.zeros(len(self.kept))
        self.earlier = np.zeros(earlier.shape[1])
        self.bias = float(np.log((positives + 0.5) / (len(rows) - positives + 1)))
        if not 0 < positives < len(rows):
            return
        column = np.full(size, -1)
        column[self.kept] = np.arange(len(self.kept))
        inside = column[flat] >= 0
        at, owner = column[flat[inside]], owner[inside]
        # gradient steps scaled per weight by the gradients seen so far
        n = len(self.kept)
        weights = np.concatenate([self.weights, self.earlier, [self.bias]])
        squares = np.full(len(weights), 1e-6)
        for _ in range(steps):
            score = np.bincount(owner, weights=weights[at], minlength=len(rows))
            score += earlier @ weights[n:-1] + weights[-1]
            error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - target) / len(rows)
            by_feature = np.bincount(at, weights=error[owner], minlength=n)
            slope = np.concatenate([by_feature, earlier.T @ error, [error.sum()]])
            slope[:-1] += 1e-5 * weights[:-1]
            squares += slope**2
            weights = weights - 0.3 * slope / np.sqrt(squares)
        self.weights, self.earlier, self.bias = weights[:n], weights[n:-1], float(weights[-1])

    def probability(self, row: np.ndarray, earlier: list[float]) -> float:
        at = np.searchsorted(self.kept, row)
        at[at == len(self.kept)] = 0
        score = self.weights[at[self.kept[at] == row]].sum() if len(self.kept) else 0.0
        score += float(np.dot(self.earlier, earlier)) + self.bias
        return float(1 / (1 + np.exp(-np.clip(score, -30, 30))))


def train_chain(rows: list[np.ndarray], targets: np.ndarray) -> list[LinearModel]:
    """One model per column of ``targets``; each also sees the earlier categories' probabilities.

    In training these come from models that have not seen the row (nor copies of it): the
    rows are dealt into folds, and each fold is scored by a model of the other folds.
    """
    fold = np.array([crc32(row.tobytes()) % FOLDS for row in rows], int)
    earlier, chain = np.zeros((len(rows), 0)), []
    for category in range(targets.shape[1]):
        target = targets[:, category].astype(float)
        chain.append(LinearModel(rows, earlier, target))
        if category + 1 < targets.shape[1]:
            unseen = np.zeros(len(rows))
            for part in range(FOLDS):
                train, test = np.flatnonzero(fold != part), np.flatnonzero(fold == part)
                model = LinearModel([rows[i] for i in train], earlier[train], target[train])
                unseen[test] = [model.probability(rows[i], earlier[i].tolist()) for i in test]
            earlier = np.column_stack([earlier, unseen])
    return chain


def classify_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    categories: list[str],
    training_rows: int = 12_000,
    threshold: float = 0.5,
    key: str = "doc_id",
) -> DataFrame:
    """Probability and decision per category for every document.

    ``labels`` has ``doc_id`` and a 0/1 column per name in ``categories``, which are predicted
    in that order, each with the probabilities of the ones before it. The result has
    ``doc_id`` and for each category ``<name>_probability`` and ``<name>`` (true from
    ``threshold`` on). Null and empty texts are scored like any text without words. Labels
    with a null are not used; of several labels for one document the largest counts, and of several
    texts under one doc_id the training takes one. Without usable labels of both kinds every document gets the
    share of positive labels. Other columns are ignored. The result names documents by the column
    ``key`` instead of ``doc_id`` if given, so rows without an id or with a repeated one can be told apart.

    The chain is trained in one task on at most ``training_rows`` labelled documents, chosen
    by a hash of their id; only word features leave the executors that read the texts. All
    documents are then scored where they are read, without a shuffle.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    known = labels.select("doc_id", *(F.col(c).cast("int") for c in categories)).dropna()
    known = known.groupBy("doc_id").agg(*(F.max(c).alias(c) for c in categories))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)
    names = [f"c{i}" for i in range(len(categories))]
    labelled = texts.join(F.broadcast(sample.toDF("doc_id", *names)), "doc_id")
    labelled = labelled.select("text", F.struct("doc_id", F.array(*names).alias("targets")).alias("label"))

    def prepared(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                yield label["doc_id"], features(text or "").tobytes(), label["targets"]

    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows, targets = [], []
        for batch in batches:
            rows += [np.frombuffer(row, "<i4") for row in batch.column(0).to_pylist()]
            targets += batch.column(1).to_pylist()
        order = sorted(range(len(rows)), key=lambda i: (rows[i].tobytes(), targets[i]))  # the same model on every run
        values = np.array([targets[i] for i in order]).reshape(len(rows), len(categories))
        for model in train_chain([rows[i] for i in order], values):
            yield model.kept.tolist(), model.weights.tolist(), [*model.earlier.tolist(), model.bias]

    examples = map_rows(labelled, prepared, "doc_id long, features binary, targets array<int>")
    examples = examples.groupBy("doc_id").agg(F.min(F.struct("features", "targets")).alias("example"))
    examples = examples.select("example.*").repartition(1)
    model_schema = "kept array<long>, weights array<double>, others array<double>"
    chain = []
    for row in map_rows(examples, trained, model_schema).collect():
        model = LinearModel.__new__(LinearModel)
        model.kept, model.weights = np.array(row.kept, int), np.array(row.weights, float)
        model.earlier, model.bias = np.array(row.others[:-1], float), row.others[-1]
        chain.append(model)
    if not chain:  # no labelled document
        chain = [LinearModel([], np.zeros((0, i)), np.zeros(0)) for i in range(len(categories))]
    scanned = documents.select(F.col(key).cast("long"), F.col("text").cast("string"))
    models = documents.sparkSession.sparkContext.broadcast(chain)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                row, chances = features(text.as_py() or ""), []
                for model in models.value:
                    chances.append(model.probability(row, chances))
                yield doc_id, *(value for chance in chances for value in (chance, chance >= threshold))

    columns = ", ".join(f"`{name}_probability` double, `{name}` boolean" for name in categories)
    return map_rows(scanned, scored, f"`{key}` long, {columns}")

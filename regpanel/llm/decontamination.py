"""Finds passages of benchmark items in documents with a Wu-Manber multi-pattern search."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regpanel.llm.arrow import map_rows, utf8_texts

#: Lower-cases A to Z and turns every ASCII character that is no letter or digit into a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if chr(b).isalnum() or b > 127 else 32 for b in range(256))
#: Benchmark characters searched for in one pass; their tables take about 100 bytes each in every worker.
PASS_CHARACTERS = 2_000_000


def words_of(text: bytes) -> tuple[bytes, ...]:
    """The words of a UTF-8 text: runs of letters a-z (A-Z lower-cased), digits and non-ASCII characters."""
    return tuple(text.translate(WORD_BYTES).split())


class WindowSearch:
    """Finds any of many word windows of one length.

    The search looks at the last two words under the window's end. Unless they occur in a
    window, the end moves on by nearly the whole length; if they end one, the windows with
    those last words are compared in full.
    """

    def __init__(self, windows: Iterable[tuple[bytes, ...]], length: int):
        self.length, self.block = length, min(2, length)
        self.default = length - self.block + 1
        self.shift: dict[tuple, int] = {}
        self.ending: dict[tuple, list[tuple]] = defaultdict(list)
        for window in windows:
            for end in range(self.block, length + 1):
                block = window[end - self.block : end]
                self.shift[block] = min(self.shift.get(block, self.default), length - end)
            self.ending[window[-self.block :]].append(window)

    def occurrences(self, words: tuple[bytes, ...]) -> Iterator[tuple[int, tuple[bytes, ...]]]:
        """The end position and the window of every occurrence, by position."""
        end, block, shift, default = self.length, self.block, self.shift, self.default
        while end <= len(words):
            last = words[end - block : end]
            if skip := shift.get(last, default):
                end += skip
                continue
            here = words[end - self.length : end]
            for window in self.ending[last]:
                if window == here:
                    yield end, window
            end += 1


class BenchmarkSearch:
    """The windows of a set of items, with a search table per window length."""

    def __init__(self, items: list[tuple[int, bytes]], window_words: int):
        self.items: dict[tuple, set] = defaultdict(set)
        for item_id, text in items:
            words = words_of(text)
            length = min(window_words, len(words))
            for start in range(len(words) - length + 1 if words else 0):
                self.items[words[start : start + length]].add(item_id)
        lengths = defaultdict(list)
        for window in self.items:
            lengths[len(window)].append(window)
        self.searches = [WindowSearch(windows, length) for length, windows in lengths.items()]

    def hits(self, words: tuple[bytes, ...]) -> tuple[list[tuple[int, int]], set]:
        """Word spans (start, end) covered by occurrences, and the items they come from."""
        spans, items = [], set()
        for search in self.searches:
            for end, window in search.occurrences(words):
                spans.append((end - search.length, end))
                items |= self.items[window]
        return spans, items


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same positions as disjoint, sorted spans."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def find_contamination(documents: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """Marks the words of each document that repeat ``window_words`` words in a row of a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``. An item with fewer words counts as one window
    of all its words; an item without words never occurs. One row per document: ``doc_id``,
    ``n_words``, ``spans`` (covered word positions as disjoint ``start``/``end`` pairs, end
    exclusive) and ``item_ids`` (sorted, nulls left out). A null text has no words. Repeated
    document rows are searched separately, repeated items once; other columns are ignored.

    The benchmark is read in passes of bounded size, each holding the search tables of its
    own items only, so a large benchmark adds passes over the documents, not memory.
    """
    context = documents.sparkSession.sparkContext
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    items = benchmark.select(F.col("item_id").cast("long"), text.alias("text")).distinct()
    characters = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = characters // PASS_CHARACTERS + 1
    schema = "doc_id long, text string, n_words long, spans array<struct<start: long, end: long>>, item_ids array<long>"
    found = documents.select(
        F.col("doc_id").cast("long"),
        F.col("text").cast("string"),
        F.lit(0).cast("long").alias("n_words"),
        F.expr("cast(array() as array<struct<start: long, end: long>>)").alias("spans"),
        F.expr("cast(array() as array<long>)").alias("item_ids"),
    )

    def search(patterns, last: bool):
        def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            tables = BenchmarkSearch(patterns.value, window_words)
            for batch in batches:
                columns = (batch.column(i).to_pylist() for i in (0, 3, 4))
                for text, doc_id, known, item_ids in zip(utf8_texts(batch.column(1)), *columns):
                    words = words_of(text)
                    spans, items = tables.hits(words)
                    spans += [(span["start"], span["end"]) for span in known]
                    merged = [{"start": start, "end": end} for start, end in merge_spans(spans)]
                    items = sorted({*items, *item_ids} - {None})
                    yield doc_id, None if last else text.decode(), len(words), merged, items

        return apply

    for number in range(passes):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number)
        patterns = context.broadcast([(row.item_id, row.text.encode()) for row in part.collect()])
        found = map_rows(found, search(patterns, number == passes - 1), schema)
    return found.drop("text")

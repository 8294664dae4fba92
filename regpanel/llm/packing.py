"""Packs tokenized documents into fixed-length training sequences with little padding.

Every task keeps a fixed number of open windows. A document's full-length pieces become
sequences of their own; its rest goes to the open window it fits best. When it fits none
and no window may be opened, the fullest window is emitted. What stays open at the end of
a task is merged in further rounds over ever fewer tasks; the last round joins the
remaining pieces end to end, so at most one sequence of the whole corpus is short.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regpanel.llm.arrow import map_rows
from regpanel.llm.tokens import word_encoder
from regpanel.storage import materialize

PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long"
)
#: Bytes of a packed token id.
ID_BYTES = 4


class _Windows:
    """The open windows of one task. A piece is (doc_id, start, doc_tokens, ids).

    ``ids`` is a view of the document's packed ids, so cutting a piece copies nothing.
    """

    def __init__(self, size: int, slots: int, max_gap: int, first_id: int):
        self.size, self.slots, self.max_gap, self.next_id = size, slots, max_gap, first_id
        self.open: list[list] = []  # [free tokens, pieces]

    def add(self, piece: tuple) -> Iterator[tuple]:
        """Places a piece and yields the rows of the sequences that this completes."""
        while len(piece[3]) >= self.size * ID_BYTES:
            head, piece = _cut(piece, self.size)
            yield from self._emit([head])
        if not piece[3]:
            return
        length = len(piece[3]) // ID_BYTES
        best = min((w for w in self.open if w[0] >= length), key=lambda w: w[0], default=None)
        if best is None:
            if len(self.open) >= self.slots:
                fullest = min(self.open, key=lambda w: w[0])
                if fullest[0] > self.max_gap:
                    head, piece = _cut(piece, fullest[0])
                    fullest[1].append(head)
                    length = len(piece[3]) // ID_BYTES
                self.open.remove(fullest)
                yield from self._emit(fullest[1])
            best = [self.size, []]
            self.open.append(best)
        best[0] -= length
        best[1].append(piece)
        if not best[0]:
            self.open.remove(best)
            yield from self._emit(best[1])

    def leftovers(self) -> Iterator[tuple]:
        """The rows of pieces in windows still open; they have no sequence yet."""
        for _, pieces in self.open:
            for doc_id, start, doc_tokens, ids in pieces:
                yield doc_id, start, len(ids) // ID_BYTES, doc_tokens, bytes(ids), None, None

    def close(self) -> Iterator[tuple]:
        """Joins the pieces of all open windows end to end and yields their sequences."""
        free, held = self.size, []
        for _, pieces in sorted(self.open, key=lambda w: w[0]):
            for piece in pieces:
                while len(piece[3]) >= free * ID_BYTES:
                    head, piece = _cut(piece, free)
                    yield from self._emit([*held, head])
                    free, held = self.size, []
                if piece[3]:
                    held.append(piece)
                    free -= len(piece[3]) // ID_BYTES
        if held:
            yield from self._emit(held)

    def _emit(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, doc_tokens, ids in pieces:
            length = len(ids) // ID_BYTES
            yield doc_id, start, length, doc_tokens, bytes(ids), self.next_id, offset
            offset += length
        self.next_id += 1


def _cut(piece: tuple, tokens: int) -> tuple[tuple, tuple]:
    doc_id, start, doc_tokens, ids = piece
    at = tokens * ID_BYTES
    return (doc_id, start, doc_tokens, ids[:at]), (doc_id, start + tokens, doc_tokens, ids[at:])


def pack_documents(
    documents: DataFrame,
    tokenizer_json: str,
    sequence_length: int = 2048,
    end_of_document: int = 1,
    open_windows: int = 64,
    max_gap: int = 32,
) -> DataFrame:
    """Packs the ``text`` of all documents into sequences of at most ``sequence_length`` tokens.

    One row per piece: ``doc_id``; ``start``, the document's tokens before the piece;
    ``length``; ``doc_tokens``, the document's tokens with the closing ``end_of_document``
    id; ``ids``, the piece's token ids as little-endian unsigned 32-bit integers;
    ``sequence_id`` and the piece's ``offset`` there. Every token lies in exactly one piece.

    A sequence closed early leaves at most ``max_gap`` tokens of padding: a wider gap is
    filled with the head of the next piece. A null or empty text is a document of one
    token. Rows with equal or null doc_ids are packed as documents of their own. Other
    columns are ignored. Tokenized pieces are written once under spark.checkpoint.dir.
    """
    spark = documents.sparkSession
    tokenizer = spark.sparkContext.broadcast(tokenizer_json)
    end = end_of_document.to_bytes(ID_BYTES, "little")

    def tokenized(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encoder = word_encoder(tokenizer.value)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + end
                yield doc_id, 0, len(ids) // ID_BYTES, memoryview(ids)

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            *columns, ids = (column.to_pylist() for column in batch.columns)
            yield from zip(*columns, map(memoryview, ids))

    def packing(read, turn: int, last: bool):
        def pack(batches: Iterator[pa.RecordBatch]) -> Iterable[tuple]:
            first_id = (turn << 56) | (TaskContext.get().partitionId() << 32)
            windows = _Windows(sequence_length, open_windows, max_gap, first_id)
            for piece in read(batches):
                yield from windows.add(piece)
            yield from windows.close() if last else windows.leftovers()

        return pack

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rounds = [materialize(map_rows(texts, packing(tokenized, 0, False), PIECE_SCHEMA), "packed-sequences")]
    while True:
        left = rounds[-1].filter("sequence_id IS NULL").select("doc_id", "start", "doc_tokens", "ids")
        # a merging task gets the leftovers of about sixteen tasks
        tokens = rounds[-1].filter("sequence_id IS NULL").agg(F.sum("length")).first()[0] or 0
        tasks = -(-tokens // (16 * open_windows * sequence_length)) or 1
        merge = packing(unpacked, len(rounds), tasks == 1)
        rounds.append(materialize(map_rows(left.repartition(tasks), merge, PIECE_SCHEMA), "packed-sequences"))
        if tasks == 1:
            break
    return reduce(DataFrame.unionByName, (r.filter("sequence_id IS NOT NULL") for r in rounds))

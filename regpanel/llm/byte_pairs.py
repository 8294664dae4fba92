"""Byte-level BPE in linear time: longest matches first, taken back where neighbours would have merged."""

from __future__ import annotations

import base64
import re
import struct
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: The split pattern that belongs to byte-level rank files.
PIECE = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: A place where every text can be cut without changing its pieces: before a space that follows a word.
CUT = re.compile(r"\S(?= )")
#: Characters after which a text is cut at the next such place.
SLICE = 65_536


class BytePairEncoder(dict):
    """Encodes and decodes texts with the ranks of a byte-level vocabulary.

    Bytes are written as Latin-1 characters. One pass of an Aho-Corasick automaton over the
    reversed piece finds the longest token at every position. Tokens are taken greedily; a
    token is kept only if merging it together with its left neighbour would give just these
    two. Otherwise a shorter token is tried, and when none is left, the neighbour is taken
    back and the position is never used again, so no position is tried twice. A sequence whose
    neighbours are all compatible is the one that the merges give.

    The mapping itself remembers the packed ids of pieces already seen. It and the table of
    compatible neighbours are emptied when they hold ``limit`` entries.
    """

    def __init__(self, rank_file: bytes, limit: int = 250_000):
        super().__init__()
        lines = map(bytes.split, rank_file.splitlines())
        self.ranks = {base64.b64decode(token).decode("latin-1"): int(rank) for token, rank in lines}
        self.tokens = {rank: token.encode("latin-1") for token, rank in self.ranks.items()}
        self.names = {rank: token for token, rank in self.ranks.items()}
        self.limit = limit
        self.neighbours: dict[tuple[int, int], bool] = {}
        self.edges: dict[tuple[str, int], list | None] = {}
        self.prefixes: dict[int, int] = {}

    @cached_property
    def matcher(self) -> ahocorasick.Automaton:
        """Finds the reversed tokens; workers that only decode never build it."""
        matcher = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            matcher.add_word(token[::-1], rank)
        matcher.make_automaton()
        return matcher

    def __missing__(self, piece: str) -> bytes:
        ids = self.piece_ids(piece.encode().decode("latin-1"))
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= 64:
            self[piece] = packed
        return packed

    def halves(self, token: str) -> list[str] | None:
        """The two parts that the last merge of a token joins; None if the merges never give this token."""
        parts = list(token)
        while len(parts) > 2:
            ranks = [self.ranks.get(a + b, len(self.ranks)) for a, b in pairwise(parts)]
            at = ranks.index(min(ranks))
            if ranks[at] == len(self.ranks):
                return None
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def edge(self, token: str, side: int) -> list[tuple[str, int]] | None:
        """What stands at one side (0 left, 1 right) of a token while it is merged, and the rank that ends it."""
        if (token, side) not in self.edges:
            parts, known = self.halves(token), None
            if parts and len(parts) == 1:
                known = [(token, len(self.ranks))]
            elif parts and all(self.edge(part, side) for part in parts):
                inner = self.edge(parts[side], side)
                known = [*inner[:-1], (parts[side], self.ranks[token]), (token, len(self.ranks))]
            self.edges[token, side] = known
        return self.edges[token, side]

    def compatible(self, left: int, right: int) -> bool:
        """True if the merges leave these two neighbours as they are; ``left`` is -1 at the start of a piece.

        Merges inside a token come in the order of their ranks. So the neighbours merge across
        their border just if, at some time, the pair there ranks before what ends either part.
        """
        known = self.neighbours.get((left, right))
        if known is None:
            if len(self.neighbours) >= self.limit:
                self.neighbours.clear()
            known = self.neighbours[left, right] = self._stay_apart(left, right)
        return known

    def _stay_apart(self, left: int, right: int) -> bool:
        after = self.edge(self.names[right], 0)
        if left < 0 or not after:
            return bool(after)
        before, i, j = self.edge(self.names[left], 1), 0, 0
        while True:
            (a, a_ends), (b, b_ends) = before[i], after[j]
            joined = self.ranks.get(a + b, len(self.ranks))
            if joined < a_ends and joined <= b_ends:  # of equal pairs, the left one merges first
                return False
            if a_ends == b_ends == len(self.ranks):
                return True
            i, j = (i + 1, j) if a_ends <= b_ends else (i, j + 1)

    def shorter(self, token: int) -> int:
        """The longest token that is a proper prefix of this one, -1 if none is."""
        if token not in self.prefixes:
            name = self.names[token]
            found = (self.ranks[name[:size]] for size in range(len(name) - 1, 0, -1) if name[:size] in self.ranks)
            self.prefixes[token] = next(found, -1)
        return self.prefixes[token]

    def piece_ids(self, piece: str) -> list[int]:
        """The token ids of one piece, given as Latin-1 characters."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        longest, last = [-1] * len(piece), len(piece) - 1
        for end, token in self.matcher.iter(piece[::-1]):
            if longest[last - end] < 0:  # the first match that ends at a place is the longest
                longest[last - end] = token
        ids, at, dead = [], 0, bytearray(len(piece) + 1)
        token = longest[0]
        while at < len(piece):
            end = at + len(self.names[token])
            if not dead[end] and self.compatible(ids[-1] if ids else -1, token):
                ids.append(token)
                at = end
                token = longest[at] if at < len(piece) else -1
                continue
            token = self.shorter(token)
            if token < 0:
                dead[at] = 1
                token = ids.pop()
                at -= len(self.names[token])
        return ids

    def encode(self, text: str) -> bytes:
        """The text's token ids as little-endian unsigned 32-bit integers; special tokens are ordinary text."""
        if len(self) >= self.limit:
            self.clear()
        packed, at = [], 0
        while at < len(text):
            cut = CUT.search(text, at + SLICE)
            end = cut.end() if cut else len(text)
            packed.append(b"".join(map(self.__getitem__, PIECE.findall(text[at:end]))))
            at = end
        return b"".join(packed)

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the packed token ids stand for."""
        numbers = np.frombuffer(ids, "<u4")
        slices = (numbers[at : at + SLICE].tolist() for at in range(0, len(numbers), SLICE))
        return b"".join(b"".join(map(self.tokens.__getitem__, part)) for part in slices)


@lru_cache(maxsize=2)
def byte_pair_encoder(rank_file: bytes) -> BytePairEncoder:
    """One encoder per Python worker, so that later tasks find its pieces already encoded."""
    return BytePairEncoder(rank_file)


def _replace_column(rows: DataFrame, source: str, target: str, rank_file: bytes, apply) -> DataFrame:
    """``rows`` with ``target`` computed batch by batch from ``source``, which it replaces."""
    ranks = rows.sparkSession.sparkContext.broadcast(rank_file)
    kept = [field for field in rows.schema.fields if field.name not in (source, target)]
    schema = StructType([*kept]).add(target, "binary")

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_pair_encoder(ranks.value)
        for batch in batches:
            values = pa.array([apply(encoder, value.as_py()) for value in batch.column(source)], pa.binary())
            columns = [*(batch.column(field.name) for field in kept), values]
            yield pa.RecordBatch.from_arrays(columns, schema=to_arrow_schema(schema))

    return rows.mapInArrow(convert, schema)


def encode_texts(documents: DataFrame, rank_file: bytes) -> DataFrame:
    """The documents with ``ids`` in place of ``text``: packed little-endian unsigned 32-bit token ids.

    ``rank_file`` holds lines of a base64 token and its rank. Texts are encoded whole, without
    special tokens; null and empty texts have no ids. Rows stay as they are otherwise, repeated
    ones and null doc_ids included; a column named ``ids`` is replaced.
    """
    texts = documents.withColumn("text", F.col("text").cast("string"))
    return _replace_column(texts, "text", "ids", rank_file, lambda encoder, text: encoder.encode(text or ""))


def decode_ids(encoded: DataFrame, rank_file: bytes) -> DataFrame:
    """The rows of :func:`encode_texts` with the ``decoded`` bytes in place of ``ids``; null ids give no bytes."""
    return _replace_column(encoded, "ids", "decoded", rank_file, lambda encoder, ids: encoder.decode(ids or b""))

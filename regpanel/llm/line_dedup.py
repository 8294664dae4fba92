"""Drops lines that earlier documents already hold, by probing sharded hash indexes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructType

from regpanel.llm.arrow import map_rows, unused_name, utf8_texts
from regpanel.storage import materialize

#: Bytes of a line key's hash.
HASH_BYTES = 16
#: Stands for a null doc_id, which counts as the largest.
LAST_ID = (1 << 63) - 1
#: Comes after every document.
NO_OWNER = (LAST_ID, LAST_ID)


class MinimalPerfectHash:
    """Maps n distinct 16-byte hashes to 0..n-1 with a few bits per hash.

    Each level has two positions per remaining hash; hashes alone at their position are
    settled there, the others go on to the next level. A hash's number is the count of
    settled positions before its own. Hashes not in the set get any number or -1.
    """

    def __init__(self, hashes: np.ndarray):
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = []
        settled, left = 0, hashes
        while len(left):
            size = 2 * len(left) + 1
            at = self._positions(left, size, len(self.levels))
            alone = np.bincount(at, minlength=size) == 1
            bits = np.packbits(alone, bitorder="little")
            bits = np.pad(bits, (0, -len(bits) % 8)).view("<u8")
            before = settled + np.cumsum(np.bitwise_count(bits), dtype=np.int64) - np.bitwise_count(bits)
            self.levels.append((size, bits, before))
            settled += int(alone.sum())
            left = left[~alone[at]]

    @staticmethod
    def _positions(hashes: np.ndarray, size: int, level: int) -> np.ndarray:
        first, second = np.random.default_rng(level).integers(1 << 62, size=2, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        mixed = hashes[:, 0] * first ^ hashes[:, 1] * second
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The number of every hash (rows of two unsigned 64-bit integers)."""
        found, left = np.full(len(hashes), -1, np.int64), np.arange(len(hashes))
        for level, (size, bits, before) in enumerate(self.levels):
            at = self._positions(hashes[left], size, level)
            word, bit = bits[at >> 6], (at & 63).astype(np.uint64)
            here = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[left[here]] = (before[at >> 6] + below)[here]
            left = left[~here]
        return found


def line_hash(line: bytes, least_characters: int) -> bytes | None:
    """The hash of a line's key (ASCII white space stripped, A-Z lower-cased); None if it is too short."""
    key = line.strip().lower()
    if len(key) < least_characters or len(key) < 4 * least_characters and len(key.decode()) < least_characters:
        return None
    return xxhash.xxh3_128_digest(key)


def _pairs(hashes: bytes) -> np.ndarray:
    return np.frombuffer(hashes, "<u8").reshape(-1, 2)


def drop_repeated_lines(
    documents: DataFrame, least_characters: int = 10, most_frequent: int = 1_000_000, lines_per_shard: int = 200_000
) -> DataFrame:
    """Keeps a line that several documents share only in the one with the smallest doc_id.

    Texts are split at line feeds. Lines count as equal when their keys are (white space
    stripped at both ends, A-Z lower-cased); keys under ``least_characters`` characters are
    never dropped. All columns return with ``text`` cut to the kept lines, plus ``n_lines``
    (before dropping) and ``n_dropped``; these two replace columns of the same names. A null
    text is one empty line and returns as an empty text. Rows that repeat a doc_id are one
    document and keep the same lines. Rows without a doc_id come after all others, in the order
    of a hash of their text; equal texts among them are one document.

    Only 16-byte hashes of lines are shuffled. Hashes in several documents are sharded; each
    shard indexes its fingerprints, counts and first documents by a minimal perfect hash,
    and documents probe it with their own hashes. A line that would bring its shard more
    probes than a whole shard should get is broadcast instead, if it is also in more than
    T / ``most_frequent`` documents, where T counts all hashes. Fewer than ``most_frequent``
    lines can be, so both the broadcast and the probes that one line brings stay bounded.
    """
    text = F.col("text").cast("string")
    # a document is named by its id or, without one, by its text
    owner = F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID))
    own = F.when(F.col("doc_id").isNull(), F.xxhash64(F.coalesce(text, F.lit("")))).otherwise(0)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            ids, keys = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for doc_id, own_key, text in zip(ids, keys, utf8_texts(batch.column(2))):
                hashes = {line_hash(line, least_characters) for line in text.split(b"\n")} - {None}
                if hashes:
                    yield doc_id, own_key, b"".join(sorted(hashes))

    texts = documents.select(owner.alias("doc_id"), own.alias("own"), text)
    held = materialize(map_rows(texts, hashed, "doc_id long, own long, hashes binary"), "line-hashes")
    each = (
        f"explode(transform(sequence(1, length(hashes), {HASH_BYTES}), i -> substring(hashes, i, {HASH_BYTES})))"
    )
    lines = held.select("doc_id", "own", F.expr(each).alias("hash")).groupBy("hash")
    counts = lines.agg(F.count("*").alias("documents"), F.min(F.struct("doc_id", "own")).alias("first"))
    counts = counts.select("hash", "documents", F.col("first.doc_id").alias("first_id"), F.col("first.own").alias("first_own"))
    repeated = materialize(counts.filter("documents > 1"), "line-index")

    total = (held.agg(F.sum(F.length("hashes"))).first()[0] or 0) // HASH_BYTES
    often = F.col("documents") > max(total / most_frequent, lines_per_shard)
    often_found = repeated.filter(often).select("hash", "first_id", "first_own").collect()
    frequent = documents.sparkSession.sparkContext.broadcast(
        {bytes(row.hash): (row.first_id, row.first_own) for row in often_found}
    )
    shards = total // lines_per_shard + 1

    def by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for doc_id, own_key, hashes in zip(*(column.to_pylist() for column in batch.columns)):
                parts: dict[int, list[bytes]] = {}
                for at in range(0, len(hashes), HASH_BYTES):
                    line = hashes[at : at + HASH_BYTES]
                    if line not in frequent.value:
                        parts.setdefault(int.from_bytes(line[:4], "big") % shards, []).append(line)
                yield from ((shard, doc_id, own_key, b"".join(part)) for shard, part in parts.items())

    answer_schema = "doc_id long, own long, hashes binary"

    def probe(index: pa.Table, probes: pa.Table) -> pa.Table:
        found: list[list] = [[], [], []]
        if index.num_rows and probes.num_rows:
            keys = _pairs(b"".join(index["hash"].to_pylist()))
            places = MinimalPerfectHash(keys)
            order = np.argsort(places.numbers(keys))
            fingerprints = keys[order, 1]
            first_ids, first_own = (index[name].to_numpy()[order] for name in ("first_id", "first_own"))
            asked = probes["hashes"].to_pylist()
            hashes = _pairs(b"".join(asked))
            sizes = [len(part) // HASH_BYTES for part in asked]
            ids, owns = (np.repeat(probes[name].to_numpy(), sizes) for name in ("doc_id", "own"))
            at = places.numbers(hashes)
            later = (first_ids[at] < ids) | (first_ids[at] == ids) & (first_own[at] < owns)
            drop = (at >= 0) & (fingerprints[at] == hashes[:, 1]) & later
            found = [ids[drop], owns[drop], [line.tobytes() for line in hashes[drop]]]
        columns = [pa.array(values, kind) for values, kind in zip(found, (pa.int64(), pa.int64(), pa.binary()))]
        return pa.table(columns, names=["doc_id", "own", "hashes"])

    number = F.conv(F.hex(F.substring("hash", 1, 4)), 16, 10).cast("long") % shards
    index = repeated.filter(~often).select(number.alias("shard"), "hash", "first_id", "first_own")
    probes = map_rows(held, by_shard, "shard long, doc_id long, own long, hashes binary")
    answers = index.groupBy("shard").cogroup(probes.groupBy("shard")).applyInArrow(probe, answer_schema)

    rows = documents.drop("n_lines", "n_dropped").withColumn("text", F.col("text").cast("string"))
    owner_name, own_name, gone_name = (unused_name(rows.columns, name) for name in ("owner", "own", "gone"))
    gone = answers.groupBy(F.col("doc_id").alias(owner_name), F.col("own").alias(own_name))
    gone = gone.agg(F.collect_set("hashes").alias(gone_name))
    joined = rows.withColumns({owner_name: owner, own_name: own}).join(gone, [owner_name, own_name], "left")
    kept_schema = StructType([*rows.schema.fields]).add("n_lines", LongType()).add("n_dropped", LongType())

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(kept_schema)
        for batch in batches:
            texts, n_lines, n_dropped = [], [], []
            columns = (batch.column(name).to_pylist() for name in (owner_name, own_name, gone_name))
            for text, doc_id, own_key, dropped in zip(utf8_texts(batch.column("text")), *columns):
                lines, dropped = text.split(b"\n"), set(dropped or ())
                kept = []
                for line in lines:
                    code = line_hash(line, least_characters)
                    if code is None or code not in dropped and frequent.value.get(code, NO_OWNER) >= (doc_id, own_key):
                        kept.append(line)
                texts.append(b"\n".join(kept))
                n_lines.append(len(lines))
                n_dropped.append(len(lines) - len(kept))
            new = {
                "text": pa.array(texts, pa.binary()).cast(pa.string()),
                "n_lines": pa.array(n_lines, pa.int64()),
                "n_dropped": pa.array(n_dropped, pa.int64()),
            }
            columns = [new[name] if name in new else batch.column(name) for name in schema.names]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)

    return joined.mapInArrow(keep, kept_schema)

"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regpanel.llm.arrow import map_rows, utf8_texts
from regpanel.llm.components import connected_components
from regpanel.storage import materialize

#: Seed of the shingle hash.
SEED = 42
#: Buckets with more fingerprints than this are searched by neighbouring values, not in pairs.
CROWDED = 32


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The 64-bit SimHash (as a signed integer) of a UTF-8 text.

    A to Z are lower-cased, words are runs without white space, and every shingle counts as
    often as it occurs. A bit is set when it is set in over half the shingle hashes. Fewer
    words than a shingle has form one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words))))))
    total, counts = 0, np.zeros(64, np.int64)
    while part := [xxhash.xxh64_intdigest(s, SEED) for s in islice(shingles, 65_536)]:
        bits = np.unpackbits(np.array(part, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
        total += len(part)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<i8")[0])


def document_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every document; null texts count as empty."""

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), utf8_texts(batch.column(1))):
                yield doc_id, fingerprint(text, shingle_words)

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_rows(texts, fingerprints, "doc_id long, fingerprint long")


def close_fingerprints(prints: DataFrame) -> DataFrame:
    """Links that connect all distinct fingerprints at most two bits apart.

    ``prints`` has one row per distinct ``fingerprint`` with its ``node`` id; the result has
    node ids ``a`` and ``b``. Fingerprints are split into four blocks. Two differing bits
    touch at most two blocks, so every close pair agrees on two of them and meets in one of
    six buckets; pairs of a bucket are then compared bit by bit.

    A crowded bucket (many near copies) would give too many pairs. Its fingerprints are
    instead listed under themselves and their 64 neighbours at one bit. Two fingerprints
    share a listed value exactly when they are at most two bits apart, and a value has at
    most 65 of them, so linking each to the first one joins the same groups.
    """
    blocks = [F.shiftrightunsigned("fingerprint", 16 * i).bitwiseAND(F.lit(0xFFFF)) for i in range(4)]
    keys = [
        F.struct(F.lit(n).alias("pair"), (blocks[i] * 65_536 + blocks[j]).alias("key"))
        for n, (i, j) in enumerate(combinations(range(4), 2))
    ]
    listed = prints.select("node", "fingerprint", F.explode(F.array(*keys)).alias("k"))
    listed = listed.select("node", "fingerprint", "k.*")
    sizes = listed.groupBy("pair", "key").agg(F.count("*").alias("size")).filter("size > 1")
    shared = materialize(listed.join(sizes, ["pair", "key"]), "simhash-buckets")

    few = shared.filter(F.col("size") <= CROWDED)
    left, right = few.alias("l"), few.alias("r")
    apart = F.bit_count(F.col("l.fingerprint").bitwiseXOR(F.col("r.fingerprint")))
    same = (F.col("l.pair") == F.col("r.pair")) & (F.col("l.key") == F.col("r.key"))
    pairs = left.join(right, same & (F.col("l.node") < F.col("r.node")) & (apart <= 2))
    pairs = pairs.select(F.col("l.node").alias("a"), F.col("r.node").alias("b"))

    crowd = shared.filter(F.col("size") > CROWDED).select("node", "fingerprint").distinct()
    near = "explode(concat(array(fingerprint), transform(sequence(0, 63), i -> fingerprint ^ shiftleft(1L, i))))"
    groups = crowd.select("node", F.expr(near).alias("value")).groupBy("value")
    groups = groups.agg(F.collect_list("node").alias("nodes"))
    stars = groups.filter("size(nodes) > 1").select(F.array_min("nodes").alias("a"), F.explode("nodes").alias("b"))
    return pairs.union(stars.filter("a <> b")).distinct()


def near_duplicates(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Groups documents whose fingerprints link at two or fewer differing bits.

    One row per document: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest doc_id reachable over links. Exact copies and documents
    without words share a fingerprint and are folded into one node before any comparison.
    Rows with a null doc_id get their fingerprint and the component of equal or close ones
    (null when there is none). Other columns are ignored.
    """
    prints = materialize(document_fingerprints(documents, shingle_words), "simhash-fingerprints")
    nodes = materialize(
        prints.filter("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "simhash-nodes"
    )
    components = connected_components(close_fingerprints(nodes))
    component = F.coalesce("component", "node").alias("component_id")
    named = nodes.join(components, "node", "left").select("fingerprint", component)
    return prints.join(named, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )

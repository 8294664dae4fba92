"""Near duplicates, repeated lines and benchmark passages against brute force."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash

from regpanel.llm import simhash
from regpanel.llm.components import connected_components
from regpanel.llm.decontamination import find_contamination
from regpanel.llm.line_dedup import MinimalPerfectHash, drop_repeated_lines
from regpanel.llm.simhash import close_fingerprints, near_duplicates

from .corpus import ODD_TEXTS, documents, prose


def groups(pairs, nodes) -> dict:
    """The smallest member of each node's group."""
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in pairs:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {n: root(n) for n in nodes}


def slow_fingerprint(text: str) -> int:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    words = re.findall("[^\\x20\\x09-\\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(spark):
    base = prose(5, 400)
    texts = [*ODD_TEXTS, base, base + " end", base.replace("alpha", "ALPHA"), base[:-3], *(prose(s, 30) for s in range(20))]
    prints = {i: slow_fingerprint(text or "") for i, text in enumerate(texts, 1)}
    close = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 2]
    rows = near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: r.fingerprint for r in rows} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r.doc_id: r.component_id for r in rows} == groups(close, prints)
    assert near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize("crowded", [0, 5, 1000])
def test_close_fingerprints_join_the_same_groups(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    source, values = random.Random(3), set()
    for _ in range(12):
        centre = source.getrandbits(64)
        for _ in range(25):
            values.add(centre ^ sum(1 << source.randrange(64) for _ in range(source.randrange(4))) & (2**64 - 1))
    nodes = dict(enumerate(sorted(values)))
    rows = [(n, int(np.uint64(v).astype(np.int64))) for n, v in nodes.items()]
    links = close_fingerprints(spark.createDataFrame(rows, "node long, fingerprint long"))
    found = groups([(r.a, r.b) for r in links.collect()], nodes)
    assert found == groups([(a, b) for a, b in combinations(nodes, 2) if (nodes[a] ^ nodes[b]).bit_count() <= 2], nodes)
    assert {r.node: r.component for r in connected_components(links).collect()}.items() <= found.items()


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(300)] + [(5, 5), (None, 7), (900, 800)]
    rows = connected_components(spark.createDataFrame(chain, "a long, b long")).collect()
    assert {r.node: r.component for r in rows} == {**dict.fromkeys(range(301), 0), 800: 800, 900: 800}


def slow_kept(texts: dict) -> dict:
    space = " \t\n\x0b\x0c\r"
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(space))
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    drop = lambda i, line: len(key(line)) >= 10 and min(holders[key(line)]) < i
    return {i: [line for line in (text or "").split("\n") if not drop(i, line)] for i, text in texts.items()}


@pytest.mark.parametrize("lines_per_shard", [50, 2])  # with 2, some lines are broadcast
def test_line_dedup_equals_brute_force(spark, lines_per_shard):
    lines = [f"{'Shared line ' * (n % 3)}{'é' * (n % 12)}{n % 7}" for n in range(60)]
    source = random.Random(1)
    texts = [*ODD_TEXTS, *("\n".join(source.choice(["", " ", "\t\xa0"]) + source.choice(lines) for _ in range(12)) for _ in range(60))]
    rows = drop_repeated_lines(documents(spark, texts), lines_per_shard=lines_per_shard).collect()
    expected = slow_kept(dict(enumerate(texts, 1)))
    assert {r.doc_id: r.text for r in rows} == {i: "\n".join(kept) for i, kept in expected.items()}
    for row in rows:
        n_lines = len((texts[row.doc_id - 1] or "").split("\n"))
        assert (row.n_lines, row.n_dropped, row.lang) == (n_lines, n_lines - len(expected[row.doc_id]), "en")
    assert drop_repeated_lines(documents(spark, [])).count() == 0


def test_perfect_hash_numbers_every_key_once():
    keys = np.random.default_rng(1).integers(1 << 63, size=(10_000, 2), dtype=np.uint64)
    places = MinimalPerfectHash(keys)
    assert sorted(places.numbers(keys).tolist()) == list(range(10_000))
    assert places.numbers(keys + np.uint64(1)).max() < 10_000


def test_contamination_equals_brute_force(spark):
    find = lambda text: re.findall("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    items = [prose(31, 25), prose(32, 12), "Stone river", "", None, "x-ray", prose(31, 25), "42 42 42 42 42 42 42 42 42 42 42"]
    texts = [*ODD_TEXTS, "so " + prose(31, 25) + " it", prose(32, 11), "42 " * 30, *(prose(s, 300) for s in range(8))]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = {r.doc_id: r for r in find_contamination(documents(spark, texts), benchmark).collect()}
    for doc_id, text in enumerate(texts, 1):
        words, hit, ids = find(text), set(), set()
        for item_id, item in enumerate(items):
            known = find(item)
            size = min(10, len(known))
            windows = {tuple(known[i : i + size]) for i in range(len(known) - size + 1)} if known else set()
            for at in range(len(words) - size + 1 if known else 0):
                if tuple(words[at : at + size]) in windows:
                    hit |= set(range(at, at + size))
                    ids.add(item_id)
        row = rows[doc_id]
        assert (row.n_words, row.item_ids) == (len(words), sorted(ids))
        assert {i for s in row.spans for i in range(s["start"], s["end"])} == hit
        assert all(a["end"] < b["start"] for a, b in zip(row.spans, row.spans[1:]))
    assert find_contamination(documents(spark, []), benchmark).count() == 0
    assert {r.n_words for r in find_contamination(documents(spark, ["a b"]), benchmark.limit(0)).collect()} == {2}


def test_contamination_in_several_passes(spark, monkeypatch):
    from regpanel.llm import decontamination

    benchmark = spark.createDataFrame([(i, prose(i, 20)) for i in range(30)], "item_id long, text string")
    table = documents(spark, [prose(i, 25) for i in range(0, 40, 3)])
    once = sorted(map(str, find_contamination(table, benchmark).collect()))
    monkeypatch.setattr(decontamination, "PASS_CHARACTERS", 1_500)
    assert sorted(map(str, find_contamination(table, benchmark).collect())) == once

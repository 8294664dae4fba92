"""The digests that the corpus jobs report, against slow versions over tables with nulls and repeated rows."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from regpanel.llm import jobs

from .test_duplicates import slow_kept

sha = lambda text: hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(spark, odd_dir) -> dict[int, str]:
    return {row.doc_id: row.text or "" for row in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}


def test_secret_report(spark, odd_dir, texts):
    forms = [
        ("assign", r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 12),
        ("access", "(AKIA[A-Z0-9]+)", 18), ("hex", "([0-9a-f]+)", 16),
    ]
    for row in jobs.secret_report(spark, odd_dir).collect():
        found = [(m.start(), n, f"{kind}:{m.start()}:{m.end()}") for n, (kind, form, least) in enumerate(forms)
                 for m in re.finditer(form, texts[row.doc_id]) if len(m[1]) >= least]
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(f[1] == n for f in found) for n in range(3)]
        assert row.base_sha256 == sha(",".join(f[2] for f in sorted(found)))


def test_packed_sequences(spark, odd_dir, texts):
    tokenizer = Tokenizer.from_str(jobs.tokenizer_file("word_bpe_49k.json").decode())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in jobs.packed_sequences(spark, odd_dir).collect():
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append((row.offset, row.length))
    assert pieces.keys() == texts.keys()
    for doc_id, rows in pieces.items():
        ids, at = np.array([*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 1], "<u4"), 0
        for row in sorted(rows, key=lambda r: r.start):
            assert (row.start, row.doc_tokens) == (at, len(ids))
            assert row.ids_crc32 == zlib.crc32(ids[at : at + row.length].tobytes())
            at += row.length
        assert at == len(ids)
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 2048


def test_contaminated_documents(spark, odd_dir, texts):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    items = defaultdict(set)
    for row in spark.read.parquet(f"{odd_dir}/benchmark.parquet").collect():
        known = words(row.text)
        for at in range(max(len(known) - 9, min(len(known), 1))):
            items[tuple(known[at : at + 10])].add(row.item_id)
    sizes = {len(window) for window in items}
    for row in jobs.contaminated_documents(spark, odd_dir).collect():
        own, hit, ids = words(texts[row.doc_id]), set(), set()
        for size in sizes:
            for at in range(len(own) - size + 1):
                if found := items.get(tuple(own[at : at + size])):
                    hit |= set(range(at, at + size))
                    ids |= found
        assert (row.n_words, row.n_hit, row.n_items, row.contaminated) == (len(own), len(hit), len(ids - {None}), bool(hit))
        assert row.items_sha256 == sha(",".join(sorted(str(i) for i in ids if i is not None)))


def test_deduplicated_lines(spark, odd_dir, texts):
    kept = slow_kept(texts)
    for row in jobs.deduplicated_lines(spark, odd_dir).collect():
        lines = len(texts[row.doc_id].split("\n"))
        assert (row.n_lines, row.n_dropped) == (lines, lines - len(kept[row.doc_id]))
        assert row.kept_sha256 == sha("\n".join(kept[row.doc_id]))

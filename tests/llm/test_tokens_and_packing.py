"""Packing and token counts against the tokenizers themselves."""

from __future__ import annotations

import os
import time
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from regpanel.llm import jobs, packing, tokens
from regpanel.llm.packing import pack_documents
from regpanel.llm.token_histogram import context_limits, length_histogram
from regpanel.llm.tokens import WordEncoder, byte_level_encoder

from .corpus import ODD_TEXTS, documents, prose

#: Made-up texts with characters that normalisation, case folding or splitting treat specially.
TRICKY = ["ΑΣ ΣΑΣ. İstanbul H̱ ß ŒUVRE", "it's WE'LL 's ...,, (a),b. A.B", "<|endoftext|> <|startoftext|>x", "a\x1cb\x85c\xa0d　e", "\x01 a\x01b", "é É É."]


@pytest.fixture(scope="module")
def words_json() -> str:
    return jobs.tokenizer_file("word_bpe_49k.json").decode()


def test_word_encoder_equals_the_tokenizer(words_json, data_root, spark):
    tokenizer = Tokenizer.from_str(words_json)
    encoder = WordEncoder(words_json, limit=500)
    stored = [row.text for row in spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).collect()]
    for text in [*filter(None, ODD_TEXTS), *TRICKY, *filter(None, stored)]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("slots", [1, 4])
def test_packing_keeps_every_token_once(spark, words_json, slots):
    texts = [*ODD_TEXTS, *(prose(seed, 5 + seed * 7 % 90) for seed in range(200))]
    table = documents(spark, texts).repartition(5)
    rows = pack_documents(table, words_json, sequence_length=64, open_windows=slots, max_gap=4).collect()
    tokenizer = Tokenizer.from_str(words_json)
    for doc_id, text in enumerate(texts, 1):
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        ids = [int(i) for r in pieces for i in np.frombuffer(r.ids, "<u4")]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [r.start for r in pieces] == [sum(p.length for p in pieces[:i]) for i in range(len(pieces))]
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    sequences: dict[int, list] = {}
    for row in sorted(rows, key=lambda r: r.offset):
        sequences.setdefault(row.sequence_id, []).append(row)
    lengths = []
    for pieces in sequences.values():
        assert [p.offset for p in pieces] == [sum(q.length for q in pieces[:i]) for i in range(len(pieces))]
        lengths.append(sum(p.length for p in pieces))
    assert max(lengths) <= 64
    assert sum(length < 60 for length in lengths) <= 1


def test_special_strings_are_packed_as_the_tokenizer_gives_them(spark, words_json):
    text = "A <|endoftext|> b<|startoftext|>"
    (row,) = pack_documents(documents(spark, [text]), words_json).collect()
    assert np.frombuffer(row.ids, "<u4").tolist() == [*Tokenizer.from_str(words_json).encode(text, add_special_tokens=False).ids, 1]


def test_words_of_a_long_text_are_encoded_in_slices(words_json, monkeypatch):
    encoder, text = WordEncoder(words_json), prose(3, 500)
    whole = encoder.encode(text)
    monkeypatch.setattr(tokens, "SLICE", 20)
    assert encoder.encode(text) == whole


def test_a_very_long_document_is_cut_without_copies():
    windows, ids = packing._Windows(2048, 4, 32, 0), bytes(80_000_000)
    begun = time.perf_counter()
    pieces = list(windows.add((1, 0, len(ids) // 4, memoryview(ids))))
    assert time.perf_counter() - begun < 10
    pieces += windows.close()
    assert sum(piece[2] for piece in pieces) == len(ids) // 4 and {piece[2] for piece in pieces[:-1]} == {2048}


def test_packing_an_empty_table(spark, words_json):
    assert pack_documents(documents(spark, []), words_json).count() == 0


def test_context_limits_equal_direct_sums(spark):
    ranks = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()
    texts = [*ODD_TEXTS, *(prose(seed, seed) for seed in range(30)), " " * 1_200_000 + "x"]
    lengths = [len(byte_level_encoder(ranks).encode(text or "")) for text in texts]
    rows = {r.context_limit: r for r in context_limits(length_histogram(documents(spark, texts), ranks)).collect()}
    assert rows.keys() == set(lengths)
    for limit, row in rows.items():
        assert row.documents == lengths.count(limit)
        assert row.documents_longer == sum(n > limit for n in lengths)
        assert row.tokens_kept == sum(min(n, limit) for n in lengths)
        assert row.tokens_kept + row.tokens_cut == sum(lengths)
        assert row["quantile"] == pytest.approx(sum(n <= limit for n in lengths) / len(lengths))
    histogram = length_histogram(documents(spark, texts), ranks)
    asked = {r.context_limit: r for r in context_limits(histogram, [1, 50, 2048, lengths[4]]).collect()}
    assert asked.keys() == {*lengths, 1, 50, 2048}
    for limit, row in asked.items():
        assert (row.documents, row.documents_longer) == (lengths.count(limit), sum(n > limit for n in lengths))
        assert row.tokens_kept == sum(min(n, limit) for n in lengths)
    assert context_limits(length_histogram(documents(spark, []), ranks), [2048]).count() == 0


def test_long_white_space_is_split_like_the_pattern_does():
    encoder = byte_level_encoder(jobs.tokenizer_file("byte_bpe_50k.tiktoken"))
    run = " \n\t " * 30_000
    for text in [run, run + "x", f"a{run} b{run}\x1c{run}c  ", f"\x1d{run}\x1f1"]:
        assert encoder.encode(text) == encoder.texts.encode_ordinary(text)
    assert len(encoder.encode("a" + "\n" * 2_000_000 + "b")) > 2

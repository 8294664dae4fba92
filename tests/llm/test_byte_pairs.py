"""Byte-level encoding against the tokenizer library, and back to the same bytes."""

from __future__ import annotations

import base64
import random

import numpy as np
import pytest
import tiktoken

from regpanel.llm import jobs
from regpanel.llm.byte_pairs import SLICE, BytePairEncoder, decode_ids, encode_texts
from regpanel.llm.tokens import BYTE_LEVEL_PATTERN

from .corpus import ODD_TEXTS, documents, prose


@pytest.fixture(scope="module")
def rank_file() -> bytes:
    return jobs.tokenizer_file("byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(rank_file) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
    return tiktoken.Encoding("library", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})


def numbers(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def test_random_strings_equal_the_library(rank_file, library):
    encoder, source = BytePairEncoder(rank_file, limit=2_000), random.Random(4)
    alphabets = ["ab", " \n\t\x1c\x85", "aeiou", "0123456789", "éà", "abcdefghijklmnopqrstuvwxyz", "北京大学", "'s't re", "=-_*#<|>"]
    for alphabet in alphabets:
        for _ in range(200):
            text = "".join(source.choice(alphabet) for _ in range(source.randrange(1, 150)))
            assert numbers(encoder.encode(text)) == library.encode_ordinary(text)
            assert encoder.decode(encoder.encode(text)) == text.encode()


def test_texts_longer_than_a_slice_are_cut_between_pieces(rank_file, library):
    encoder = BytePairEncoder(rank_file)
    for text in [prose(3, 40_000), "x" * (SLICE - 1) + "  y" * 9, " " * (SLICE + 5) + "word " * 20]:
        assert numbers(encoder.encode(text)) == library.encode_ordinary(text)


def test_every_document_returns_from_its_ids(spark, rank_file, library):
    texts = [*ODD_TEXTS, "<|endoftext|> is ordinary text", *(prose(seed, 50) for seed in range(40))]
    table = documents(spark, texts).withColumnRenamed("source", "ids")
    encoded = encode_texts(table.union(table.limit(1)), rank_file)
    assert encoded.columns == ["doc_id", "lang", "n_lines", "ids"]
    rows = encoded.collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        assert numbers(row.ids) == library.encode_ordinary(texts[row.doc_id - 1] or "")
    decoded = decode_ids(encoded, rank_file).collect()
    assert all(bytes(row.decoded) == (texts[row.doc_id - 1] or "").encode() for row in decoded)
    assert decode_ids(encode_texts(documents(spark, []), rank_file), rank_file).count() == 0

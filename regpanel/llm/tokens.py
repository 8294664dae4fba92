"""Token ids from public tokenizer files, fast enough for whole corpora."""

from __future__ import annotations

import base64
import json
import re
import struct
from functools import lru_cache

import tiktoken
from tokenizers import Tokenizer

#: Marks a word's end inside the merge table; no plain word holds this character.
WORD_END = "\x01"
#: Words whose pieces do not depend on normalisation: Latin-1 letters, then at most one mark.
PLAIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]?")
#: The split pattern that belongs to byte-level rank files.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space from this length on is split off by hand; the pattern's look-ahead would overflow its stack.
LONG_BLANK = 100_000
#: White space as the split pattern knows it, which leaves out four control characters that Python counts.
BLANKS = re.compile(rf"[^\S\x1c-\x1f]{{{LONG_BLANK},}}")
#: Characters after which a long text is cut at the next space, so that its words are not all held at once.
SLICE = 1_000_000


class WordEncoder(dict):
    """Encodes texts word by word with a tokenizer that drops white space and marks word ends.

    Such a tokenizer never joins characters across a space, so the ids of a text are the
    ids of its words in order. Words repeat, so this mapping keeps each word's ids (packed
    as little-endian unsigned 32-bit integers) once seen; it is emptied when it holds
    ``limit`` words. Plain words go through a merge table built from the same vocabulary:
    every vocabulary entry has exactly one merge rule, which makes "join the pair whose
    result ranks first" and "apply the first merge rule" the same. All other words go
    through the tokenizer itself. Strings of special tokens become those tokens, as in the
    tokenizer's own settings.
    """

    def __init__(self, tokenizer_json: str, limit: int = 400_000):
        super().__init__()
        settings = json.loads(tokenizer_json)
        model = settings["model"]
        if model.get("end_of_word_suffix") != "</w>":
            raise ValueError("the tokenizer must mark word ends with </w>")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = {token["content"]: struct.pack("<I", token["id"]) for token in settings["added_tokens"]}
        self.special_names = re.compile(f"({'|'.join(map(re.escape, self.special))})")
        self.limit = limit
        self.merges = _merge_table(model["vocab"])

    def __missing__(self, word: str) -> bytes:
        if PLAIN_WORD.fullmatch(word):
            letters, mark = (word[:-1], word[-1]) if word[-1] in ".," else (word, "")
            ids = self.merges.encode_ordinary(letters.lower() + WORD_END)
            packed = struct.pack(f"<{len(ids)}I", *ids) + (self[mark] if mark else b"")
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
            packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(word) <= 64:
            self[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """The text's token ids, packed as little-endian unsigned 32-bit integers."""
        if len(self) > self.limit:
            self.clear()
        if any(name in text for name in self.special):
            parts = self.special_names.split(text)
            return b"".join(self.special[part] if n % 2 else self._words(part) for n, part in enumerate(parts))
        return self._words(text)

    def _words(self, text: str) -> bytes:
        packed, at = [], 0
        while at <= len(text):
            end = text.find(" ", at + SLICE) if len(text) - at > SLICE else -1
            end = len(text) if end < 0 else end
            packed.append(b"".join(map(self.__getitem__, text[at:end].replace("\n", " ").split(" "))))
            at = end + 1
        return b"".join(packed)


def _merge_table(vocabulary: dict[str, int]) -> tiktoken.Encoding:
    """The vocabulary as byte strings, word ends written as ``WORD_END``."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    byte_of = {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}
    end = WORD_END.encode()
    ranks = {end: len(vocabulary)}
    for piece, token in vocabulary.items():
        body, last = (piece[:-4], end) if piece.endswith("</w>") else (piece, b"")
        if set(body) <= byte_of.keys() and end not in (spelled := bytes(map(byte_of.get, body))):
            ranks[spelled + last] = token
    return tiktoken.Encoding("words", pat_str=r"[^\x01]+\x01", mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=2)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder per Python worker, so that later tasks find its words already encoded."""
    return WordEncoder(tokenizer_json)


class ByteLevelEncoder:
    """Encodes texts of any length with the ranks of a byte-level vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.texts = tiktoken.Encoding("texts", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.blanks = tiktoken.Encoding("blanks", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        """The text's token ids; strings of special tokens are ordinary text."""
        ids, at = [], 0
        for blank in BLANKS.finditer(text) if len(text) >= LONG_BLANK else ():
            end = blank.end() - (blank.end() < len(text))  # the last blank belongs to the word after it
            ids += self.texts.encode_ordinary(text[at : blank.start()])
            ids += self.blanks.encode_ordinary(text[blank.start() : end])
            at = end
        return ids + self.texts.encode_ordinary(text[at:])


@lru_cache(maxsize=2)
def byte_level_encoder(rank_file: bytes) -> ByteLevelEncoder:
    """The byte-level encoder of a rank file (lines of a base64 token and its rank)."""
    return ByteLevelEncoder({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())})

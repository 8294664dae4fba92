"""Recognises license notices in documents by how well known notices compress them."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regpanel.llm.arrow import map_rows
from regpanel.llm.license_templates import KNOWN_BY_WORDING, MODIFIERS, NAMES, NEGATIONS, TELLING, TEMPLATES, WITHOUT_VERSION

#: Words that only lines of a license notice are expected to hold.
CUE = re.compile(
    r"licen[sc]e|copyright|rights reserved|redistribut|permission|warrant|public domain|merchantab"
    r"|creative commons|\bCC[ -]?(?:BY|0)\b|\b[AL]?GPL",
    re.I,
)
#: A word, or a version number that may follow a short name directly, as in GPLv3.
WORD = re.compile(r"(?<![a-z0-9])(?:l|a)?gpl(?=v?[0-9])|v?[0-9](?:\.[0-9])?(?![a-z0-9]|\.[0-9])|[a-z0-9]+(?:\.[0-9]+)*", re.I | re.A)
VERSION = re.compile(r"v?([0-9])(\.[0-9])?")
#: A line next to a cue belongs to the notice if this share of its words occurs in notices.
KNOWN_SHARE = 0.7
#: So many agreeing words show a license by its wording alone.
TELLING_WORDS = 8
#: Words that may stand between the name of a license and its version.
BEFORE_VERSION = {"license", "licence", "version", "v"}
#: What stands before a notice in its sentence and says that the license does not apply.
NEGATED = re.compile(r"(?:\b(?:not|never|no longer)|n't)\b(?:(?!\bbut\b)[^.!?;,\n]){0,40}$", re.I)
SCHEMA = "license: string, start: long, end: long, reduction: double, different_words: long"


def word_of(match: re.Match) -> str:
    """The word in lower case; every version number is the same word, #."""
    return "#" if VERSION.fullmatch(match[0].lower()) else match[0].lower()


def words_of(text: str) -> list[str]:
    return [word_of(match) for match in WORD.finditer(text)]


@dataclass(frozen=True)
class License:
    """A license's wordings, a compressor primed with them, and how a notice names it."""

    wordings: tuple[tuple[str, ...], ...]
    compressor: zstandard.ZstdCompressor
    named: re.Pattern


@lru_cache(maxsize=1)
def _licenses() -> tuple[dict[str, License], frozenset[str], frozenset[tuple]]:
    """All licenses, all their words, and the word groups that only notices are expected to hold.

    These groups are three words in a row of any wording, or two that name a license.
    """
    known, groups = {}, set()
    for name, text in TEMPLATES.items():
        wordings = tuple(tuple(words_of(wording)) for wording in text.split("\n"))
        content = "\n".join(map(" ".join, wordings)).encode()
        primed = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        compressor = zstandard.ZstdCompressor(level=19, dict_data=primed, write_content_size=False)
        known[name] = License(wordings, compressor, re.compile(rf"\b(?:{NAMES[name]})(?!\w)"))
        for words in wordings:
            groups |= set(zip(words, words[1:], words[2:]))
            groups |= {pair for pair in zip(words, words[1:]) if known[name].named.search(" ".join(pair))}
    return known, frozenset(w for found in known.values() for words in found.wordings for w in words), frozenset(groups)


def candidate_blocks(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of runs of lines that hold a cue or, next to such a line, mostly notice words."""
    if not CUE.search(text):
        return
    notice_words, at, lines = _licenses()[1], 0, []
    for line in text.split("\n"):
        words = words_of(line)
        if not words:  # an empty line does not end a notice
            at += len(line) + 1
            continue
        cue = bool(CUE.search(line))
        belongs = cue or sum(w in notice_words for w in words) >= KNOWN_SHARE * len(words)
        lines.append((at, at + len(line), cue, belongs))
        at += len(line) + 1
    run: list[tuple] = []
    for line in [*lines, (at, at, False, False)]:
        if line[3]:
            run.append(line)
            continue
        if any(cue for _, _, cue, _ in run):
            yield run[0][0], run[-1][1]
        run = []


def _size(words: tuple[str, ...], compressor: zstandard.ZstdCompressor | None = None) -> int:
    compressor = compressor or zstandard.ZstdCompressor(level=19, write_content_size=False)
    return len(compressor.compress(" ".join(words).encode()))


def _agreement(found: License, by_wording: bool, block: tuple[str, ...], least_share: float) -> tuple | None:
    """The part of the block that agrees best with one wording: agreeing less differing words, start, end, differing.

    It reaches from the first to the last run of agreeing words. Neither side has a telling word
    that the other lacks there, no modifier of another license stands next to it, no word in it
    negates it, and it names the license or has enough of its wording.
    """
    best = None
    for wording in found.wordings:
        runs = []
        for at, start, size in SequenceMatcher(None, wording, block, autojunk=False).get_matching_blocks():
            if size >= 3 or size and found.named.search(" ".join(block[start : start + size])):
                runs.append((at, start, size))
        for first, (at, start, _) in enumerate(runs):
            if start and block[start - 1] in MODIFIERS:
                continue
            agreeing, known, before = 0, at, start
            for known_at, run_start, size in runs[first:]:
                between = {*block[before:run_start], *wording[known:known_at]}
                if not TELLING.isdisjoint(between) or not NEGATIONS.isdisjoint(block[before:run_start]):
                    break
                agreeing, known, before = agreeing + size, known_at + size, run_start + size
                different = before - start - agreeing
                if different > (1 - least_share) * (before - start) or best and agreeing - different <= best[0]:
                    continue
                if before < len(block) and block[before] in MODIFIERS:
                    continue
                if by_wording and agreeing >= TELLING_WORDS or found.named.search(" ".join(block[start:before])):
                    best = agreeing - different, start, before, different
    return best


@lru_cache(maxsize=4_096)
def identify(block: tuple[str, ...], least_share: float) -> tuple[str, int, int, float, int] | None:
    """License, start and end in the block, size reduction and differing words of its clearest notice, if any.

    The block is compressed once alone and once with each license's wordings as a dictionary. The
    license that compresses it best is compared word by word first. If no part of the block
    agrees with it, the next one follows; of equally good ones the longest agreement wins.
    """
    alone, sizes = _size(block), {}
    for name, found in _licenses()[0].items():
        sizes.setdefault(_size(block, found.compressor), []).append(name)
    for size in sorted(size for size in sizes if size < alone):
        fits = []
        for name in sizes[size]:
            if part := _agreement(_licenses()[0][name], name in KNOWN_BY_WORDING, block, least_share):
                fits.append((-part[0], name, *part[1:]))
        if fits:
            _, name, start, end, different = min(fits)
            notice = block[start:end]
            return name, start, end, 1 - _size(notice, _licenses()[0][name].compressor) / _size(notice), different
    return None


def notices(text: str, least_share: float) -> Iterator[dict]:
    """The license notices of a text, wherever they stand in a line or sentence."""
    longest = int(max(len(words) for found in _licenses()[0].values() for words in found.wordings) / least_share) + 1
    groups = _licenses()[2]
    for block_start, block_end in candidate_blocks(text):
        places = list(WORD.finditer(text, block_start, block_end))
        words = [word_of(match) for match in places]
        start = end = 0
        for at in range(len(words) + 1):
            size = 3 if tuple(words[at : at + 3]) in groups else 2 if tuple(words[at : at + 2]) in groups else 0
            # words too far apart for one notice are looked at separately
            if end and (at == len(words) or size and at - end > (1 - least_share) * longest):
                yield from _notices_between(text, places, words, start, end, least_share, longest)
                end = 0
            if size:
                start, end = start if end else at, max(end, at + size)


def _notices_between(
    text: str, places: list[re.Match], words: list[str], start: int, end: int, least_share: float, longest: int
) -> Iterator[dict]:
    """The notices among the words from ``start`` to ``end``, however many follow each other.

    A step looks at twice as many words as a notice can have, and settles those that begin in the
    first half; they are whole there.
    """
    while start < end:
        step, reached = start + longest, start + longest
        for first, last, notice in _notices_within(text, places, words, start, min(end, step + longest), least_share):
            if first >= step and end > step + longest:
                break
            yield notice
            reached = max(reached, last)
        start = reached if end > step + longest else end


def _notices_within(
    text: str, places: list[re.Match], words: list[str], start: int, end: int, least_share: float
) -> Iterator[tuple[int, int, dict]]:
    """First and last word and details of the notices from ``start`` to ``end``: the clearest, and those around it."""
    found = identify(tuple(words[start:end]), least_share) if start < end else None
    if not found:
        return
    name, first, last, reduction, different = found
    first, last = start + first, start + last
    yield from _notices_within(text, places, words, start, first, least_share)
    if name not in WITHOUT_VERSION:
        number = next((i for i in range(first, last) if words[i] == "#"), None)
        if number is None:
            after = last
            while after < len(words) and words[after] in BEFORE_VERSION:
                after += 1
            if after < len(words) and words[after] == "#":
                number, different, last = after, different + after + 1 - last, after + 1
        if number is not None:
            version = VERSION.fullmatch(places[number][0].lower())
            name = f"{name}-{version[1]}{version[2] or '.0'}"
    stop = places[last - 1].end()
    while stop < len(text) and text[stop] in ".!)\"'/":
        stop += 1
    begin = places[first].start()
    if not NEGATED.search(text, max(begin - 60, 0), begin):
        yield first, last, {
            "license": name, "start": begin, "end": stop, "reduction": reduction, "different_words": different
        }
    yield from _notices_within(text, places, words, last, end, least_share)


def find_licenses(documents: DataFrame, least_share: float = 0.85) -> DataFrame:
    """License notices in every whole text: ``doc_id`` and ``notices``.

    ``notices`` lists ``license``, ``start`` and ``end`` in characters (end exclusive), the
    ``reduction`` in compressed size that the license's known notice brings, and
    ``different_words``, the words not worded as there. A notice reaches from its first to its
    last agreeing words, whatever stands around it; at least ``least_share`` of its words must
    agree. ``license`` ends in the version if the notice states one. A sentence that says a
    license does not apply is no notice. Null and empty texts have no notices; repeated rows are
    scanned separately; other columns are ignored. Texts are scanned where they are read,
    without a shuffle.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                yield doc_id, list(notices(text.as_py() or "", least_share))

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_rows(texts, scan, f"doc_id long, notices array<struct<{SCHEMA}>>")

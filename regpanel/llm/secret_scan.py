"""Finds credentials in documents: known forms first, then strings that look random."""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import erfc, floor, log2, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regpanel.llm.arrow import map_rows
from regpanel.storage import materialize

#: An assignment of a credential; its value must have 12 characters or more.
ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS_KEY = re.compile("AKIA[A-Z0-9]{14,}")
HEX_STRING = re.compile("[0-9a-f]{16,}")
#: Strings worth a randomness test: runs of characters that encodings use.
CANDIDATE = re.compile("[A-Za-z0-9+/_-]{20,}={0,2}")
#: Encodings by alphabet; a string's encoding is the first that has all its characters.
ALPHABETS = (
    "0123456789",
    "0123456789abcdef",
    "0123456789ABCDEF",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "0123456789abcdefghijklmnopqrstuvwxyz",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "+/0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "+-/0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ_abcdefghijklmnopqrstuvwxyz",
)
#: Lower ends of the length bands that have a false-discovery limit each.
LENGTH_BANDS = (20, 24, 32, 48, 64, 96)
#: Bytes whose neighbours are counted at once.
SLICE = 1_000_000
#: Strings that fit a uniform source worse than this fail the battery.
LEAST_FIT = 0.001


def known_forms(text: str) -> list[tuple[str, int, int]]:
    """Assignments, access keys and hexadecimal strings as (kind, start, end), by start, then kind."""
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, "access", m.end()) for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), 2, "hex", m.end()) for m in HEX_STRING.finditer(text)]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def randomness(string: str) -> tuple[int, float]:
    """Inferred encoding, and fit to a uniform random source.

    Three tests ask whether the characters could be drawn evenly and independently from
    the encoding's alphabet: chi-squared of the character counts, the number of runs in the
    upper and lower half of the alphabet, and the correlation of neighbours. The fit is the
    smallest of their p-values times three, at most 1.
    """
    encoding = next(i for i, alphabet in enumerate(ALPHABETS) if set(string) <= set(alphabet))
    size, length = len(ALPHABETS[encoding]), len(string)
    codes = np.array([ALPHABETS[encoding].index(c) for c in string])
    counts = np.bincount(codes)
    chi_squared = size / length * float((counts**2).sum()) - length
    free = size - 1
    spread = (np.cbrt(max(chi_squared, 0) / free) - 1 + 2 / (9 * free)) / sqrt(2 / (9 * free))  # nearly normal
    uneven = erfc(spread / sqrt(2)) / 2
    high = codes >= size / 2
    n_high, n_low = int(high.sum()), int((~high).sum())
    runs = clustered = 0.0
    if n_high and n_low:
        mean = 2 * n_high * n_low / length + 1
        variance = (mean - 1) * (mean - 2) / (length - 1)
        changes = 1 + int((high[1:] != high[:-1]).sum())
        runs = erfc(abs(changes - mean) / sqrt(2 * variance)) if variance > 0 else 0.0
        centred = codes - codes.mean()
        serial = float((centred[1:] * centred[:-1]).sum() / (centred**2).sum())
        clustered = erfc(abs(serial) * sqrt(length / 2))
    return encoding, min(1.0, 3 * min(uneven, runs, clustered))


def pair_counts(text: str) -> np.ndarray:
    """How often each pair of neighbouring ASCII characters occurs, as first * 128 + second; others count as NUL."""
    codes, pairs = np.frombuffer(text.encode(), np.uint8), np.zeros(128 * 128, np.int64)
    for at in range(0, len(codes) - 1, SLICE):  # wide integers only for a slice at a time
        part = codes[at : at + SLICE + 1].astype(np.int64)
        part[part > 127] = 0
        pairs += np.bincount(part[:-1] * 128 + part[1:], minlength=128 * 128)
    return pairs


def ordinary_bits(pairs: np.ndarray) -> np.ndarray:
    """Bits that ordinary text needs for each character after each other one, from its pair counts.

    Pairs that are rare or missing there fall back on the frequency of the second character.
    """
    pairs = pairs.reshape(128, 128)
    single = pairs.sum(axis=0) / max(pairs.sum(), 1)
    after = pairs / np.maximum(pairs.sum(axis=1, keepdims=True), 1)
    return -np.log2(0.9 * after + 0.09 * single + 0.01 / 128)


def surprise(string: str, encoding: int, bits: np.ndarray) -> float:
    """Bits by which a uniform random source explains the string better than ordinary text does.

    Ordinary text has a string of surprise s or more with a chance of at most 2**-s; the
    choice among the encodings is paid for.
    """
    codes = np.frombuffer(string.encode(), np.uint8)
    uniform = (len(codes) - 1) * log2(len(ALPHABETS[encoding])) + log2(len(ALPHABETS))
    return float(bits[codes[:-1], codes[1:]].sum()) - uniform


def discovery_limits(histogram: list[tuple[int, int, int]], rate: float) -> dict[int, int]:
    """Per length band the least evidence that keeps the share of false discoveries at ``rate``.

    ``histogram`` counts strings by (band, evidence), where evidence e means a chance of at
    most 2**(-e/4). This is the Benjamini-Hochberg rule with chances rounded up.
    """
    limits: dict[int, int] = {}
    for band in {row[0] for row in histogram}:
        rows = sorted(((e, n) for b, e, n in histogram if b == band), reverse=True)
        tested, found = sum(n for _, n in rows), 0
        for evidence, n in rows:
            found += n
            if evidence > 0 and 2 ** (-evidence / 4) * tested <= rate * found:
                limits[band] = evidence
    return limits


def find_secrets(documents: DataFrame, false_discovery_rate: float = 0.01) -> DataFrame:
    """Secrets in every whole text: ``doc_id``, ``known`` and ``spans``.

    Both are arrays of ``kind``, ``start`` and ``end`` in characters, end exclusive, sorted
    by start and then in the order assign, access, hex, random. ``known`` has the known
    forms; ``spans`` adds random strings that overlap none of them. Null texts count as
    empty; repeated rows are scanned separately; other columns are ignored.

    A string is reported as random if it passes the tests of :func:`randomness` and if, among
    all strings of its length band in the corpus, the expected share of ordinary text stays
    under ``false_discovery_rate``. How ordinary a string is follows from its pairs of neighbouring
    characters, counted over all texts without the strings that pass the tests.
    """
    scanned = materialize(
        map_rows(
            documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")),
            _scan,
            "doc_id long, known array<struct<kind: string, start: long, end: long>>,"
            " candidates array<struct<string: string, start: long, end: long, encoding: int, fit: double>>,"
            " pairs array<long>",
        ),
        "secret-candidates",
    )
    counted = scanned.filter("pairs IS NOT NULL").select(F.posexplode("pairs").alias("code", "n")).filter("n != 0")
    totals = np.zeros(128 * 128)
    for row in counted.groupBy("code").agg(F.sum("n").alias("n")).collect():
        totals[row.code] = row.n
    bits = ordinary_bits(totals)

    def evidence(candidate: dict) -> tuple[int, int]:
        band = sum(len(candidate["string"]) >= least for least in LENGTH_BANDS)
        if candidate["fit"] < LEAST_FIT:
            return band, 0
        return band, floor(4 * min(max(surprise(candidate["string"], candidate["encoding"], bits), 0), 200))

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for candidates in batch.column(0).to_pylist():
                yield from map(evidence, candidates)

    tested = map_rows(scanned.filter("size(candidates) > 0").select("candidates"), judged, "band int, evidence int")
    histogram = [tuple(row) for row in tested.groupBy("band", "evidence").count().collect()]
    limits = discovery_limits(histogram, false_discovery_rate)

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for doc_id, known, candidates in zip(*(column.to_pylist() for column in batch.columns)):
                spans = list(known)
                for candidate in candidates:
                    band, found = evidence(candidate)
                    start, end = candidate["start"], candidate["end"]
                    if found >= limits.get(band, 1 << 30) and all(k["end"] <= start or k["start"] >= end for k in known):
                        spans.append({"kind": "random", "start": start, "end": end})
                yield doc_id, known, sorted(spans, key=lambda span: span["start"])

    schema = ", ".join(f"{name} array<struct<kind: string, start: long, end: long>>" for name in ("known", "spans"))
    return map_rows(scanned.select("doc_id", "known", "candidates"), chosen, f"doc_id long, {schema}")


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Known forms and tested strings of each text; a batch's last row also counts its ordinary character pairs."""
    for batch in batches:
        texts = [text or "" for text in batch.column(1).to_pylist()]
        pairs = pair_counts("\n".join(texts))
        for left, doc_id, text in zip(range(len(texts) - 1, -1, -1), batch.column(0).to_pylist(), texts):
            known = [{"kind": kind, "start": start, "end": end} for kind, start, end in known_forms(text)]
            candidates = []
            for match in CANDIDATE.finditer(text):
                string = match[0].rstrip("=")
                encoding, fit = randomness(string)
                if fit >= LEAST_FIT:
                    codes = np.frombuffer(string.encode(), np.uint8).astype(np.int64)
                    np.subtract.at(pairs, codes[:-1] * 128 + codes[1:], 1)
                place = {"string": string if fit >= LEAST_FIT else string[:LENGTH_BANDS[-1]]}
                place |= {"start": match.start(), "end": match.end()}
                candidates.append(place | {"encoding": encoding, "fit": fit})
            yield doc_id, known, candidates, None if left else pairs.tolist()

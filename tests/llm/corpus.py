"""Small documents that the tests of this folder share. All texts, secrets included, are made up."""

from __future__ import annotations

import random

WORDS = "alpha beta gamma delta river stone, House. Éclair naïve 北京 42 x-ray don't a".split()


def prose(seed: int, words: int) -> str:
    source = random.Random(seed)
    return "".join(source.choice(WORDS) + source.choice([" ", " ", " ", "\n", "\t", "  "]) for _ in range(words))


def documents(spark, texts: list, first_id: int = 1):
    """A table with ids, the texts, and columns whose names also occur in results."""
    rows = [(first_id + i, text, "en", None, 7) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_lines long")


ODD_TEXTS = [None, "", " ", "\n\n", "a", prose(1, 40), prose(1, 40), prose(2, 3000), " x\x00y\x1fz", "é" * 5000]

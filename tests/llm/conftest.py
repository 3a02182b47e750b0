"""Small made-up documents with the odd rows that every operator must take."""

from __future__ import annotations

import random

import pytest

# Columns named like those the operators make themselves.
CLASHING = ("fp", "kind", "start", "digest", "ids", "bucket", "words", "component_id")


@pytest.fixture(scope="session")
def prose():
    """A function that gives made-up prose of so many words, the same for the same seed."""
    def make(words: int, seed: int, syllables: str = "the an er on ing re at en nd ou") -> str:
        rng = random.Random(seed)
        parts = syllables.split()
        return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(words))
    return make


@pytest.fixture(scope="session")
def documents(spark):
    """A function that turns ``(doc_id, text)`` pairs into a documents table with extra columns."""
    def make(rows: list[tuple], lang: str | None = "en"):
        return spark.createDataFrame(
            [(key, text, lang, None, None if text is None else len(text), *range(len(CLASHING)))
             for key, text in rows],
            "doc_id long, text string, lang string, source string, n_chars long, "
            + ", ".join(f"{name} int" for name in CLASHING)).repartition(3)
    return make


@pytest.fixture(scope="session")
def odd_rows(prose):
    """Null, empty, blank, repeated and very long texts, a missing id and a shared id."""
    text = prose(120, 1)
    return [(1, text), (1, text), (2, None), (3, ""), (4, " \t\n"), (5, "x " * 30_000), (6, prose(40_000, 2)),
            (None, text), (7, "日本語 é 🙂 " * 40), (8, "-- 12 --"), (1, "another text with the same id")]

"""Quality rules whose cutoffs follow each language and source.

A fixed cutoff that fits prose in one language rejects good documents in
another.  Here every rate (symbols, capitals, repeated lines, repeated words,
word length) is summarised in a mergeable quantile sketch per language and
source, the cutoffs are read off the sketches, and joined back to filter.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tables import map_texts, read_table, saved

WHITE_SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# A language and source with so many documents counts half, its whole language the other half.
HALF_WEIGHT = 200
# How many quartile ranges beyond the quartiles a rate may lie.
SPREAD = 3.0

MEASURES = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,"
            " n_repeat_words bigint, n_lines bigint, n_capitals bigint")
# Each rate with the distance from the bulk that is never held against a document.
RATES = {
    "symbol_rate": ("n_symbols / n_words", 0.1),
    "capital_rate": ("n_capitals / word_chars", 0.15),
    "dup_line_rate": ("n_dup_lines / n_lines", 0.25),
    "repeat_rate": ("n_repeat_words / n_words", 0.15),
    "word_length": ("word_chars / n_words", 1.5),
}


def measure(text: bytes) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one UTF-8 text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    kept = text.translate(None, WHITE_SPACE)
    return (len(words), len(kept.decode("utf-8", "replace")), len(kept) - len(kept.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), len(lines),
            len(kept) - len(kept.translate(None, CAPITALS)))


def repeated_words(words: list[bytes], window: int = WINDOW_WORDS) -> int:
    """Words inside windows of ``window`` (a power of two) words found twice or more.

    Windows are compared exactly: numbers for single words are paired into
    numbers for runs of two, four, ... words.
    """
    if len(words) <= window:
        return 0
    known: dict[bytes, int] = {}
    runs = np.array([known.setdefault(w, len(known)) for w in words], dtype=np.int64)
    distinct, span = len(known), 1
    while span < window:
        if distinct == len(runs):
            return 0
        values, runs = np.unique(runs[:-span] * distinct + runs[span:], return_inverse=True)
        distinct, span = len(values), 2 * span
    starts = np.flatnonzero(np.bincount(runs)[runs] > 1)
    edges = np.bincount(starts, minlength=len(words) + 1)
    edges -= np.bincount(starts + window, minlength=len(words) + 1)
    return int((np.cumsum(edges) > 0).sum())


def cutoffs(measured: DataFrame, groups: tuple[str, str]) -> DataFrame:
    """Lowest and highest accepted value of each rate per pair of ``groups``.

    The sketches of a language's sources are merged into one.  The quartiles of
    a source and those of its language are averaged; the source weighs the more
    the more documents it has, so one more document never changes much.
    """
    outer, inner = groups
    parts = measured.groupBy(outer, inner).agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(r).alias(r) for r in RATES))
    wider = parts.groupBy(outer).agg(*(F.kll_merge_agg_double(r).alias(f"{r}_outer") for r in RATES))
    weight = F.col("n") / (F.col("n") + HALF_WEIGHT)
    bounds = parts.join(wider, outer)
    for rate, (_, slack) in RATES.items():
        low, high = (weight * F.kll_sketch_get_quantile_double(rate, F.lit(q))
                     + (1 - weight) * F.kll_sketch_get_quantile_double(f"{rate}_outer", F.lit(q)) for q in (0.25, 0.75))
        reach = SPREAD * (high - low) + slack
        bounds = bounds.withColumn(f"{rate}_low", low - reach).withColumn(f"{rate}_high", high + reach)
    return bounds.select(outer, inner, *(f"{rate}_{end}" for rate in RATES for end in ("low", "high")))


def adaptive_quality(docs: DataFrame, key: str = "doc_id", text: str = "text",
                     groups: tuple[str, str] = ("lang", "source")) -> DataFrame:
    """``key``, the measures, ``base_failed`` and ``kept`` per row of ``docs``.

    ``base_failed``: fewer than 20 words, or over 30 % of the words in
    8-word windows that occur twice or more.  ``kept``: not ``base_failed`` and
    every rate within the cutoffs of the row's language and source.  A null
    text has no words; null languages and sources form groups of their own.
    Rows that repeat are judged each; extra columns are ignored.
    """
    named = docs.select(F.col(key), F.col(text).alias("__body"),
                        *(F.coalesce(F.col(g).cast("string"), F.lit("")).alias(f"__g{i}")
                          for i, g in enumerate(groups)))
    rows = saved(map_texts(named, lambda: measure, MEASURES, "__body", (key, "__g0", "__g1")), "quality")
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    rated = rows.withColumn("base_failed", failed).withColumns(
        {r: F.when(F.col("n_words") > 0, F.expr(value)) for r, (value, _) in RATES.items()})
    bounds = cutoffs(rated.where(~F.col("base_failed")), ("__g0", "__g1"))
    inside = ~F.col("base_failed")
    for rate in RATES:
        inside &= F.col(rate).between(F.col(f"{rate}_low"), F.col(f"{rate}_high"))
    return (rated.join(bounds, ["__g0", "__g1"], "left")
            .select(key, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", F.coalesce(inside, F.lit(False)).alias("kept")))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its quality measures and verdict."""
    return adaptive_quality(read_table(spark, base_dir, "documents"))

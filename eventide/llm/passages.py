"""Removing passages that repeat across documents, found by content-defined chunks.

A rolling hash over the text decides where chunks end, so an insertion moves
only the chunks around it and equal passages fall into equal chunks wherever
they stand.  Runs of chunks that other documents hold too only show where to
look: there, every window of as many words as the shortest passage is compared,
so a passage has its exact ends and stands as a whole in one earlier document.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.tables import ROW, map_texts, read_table, saved, short_lived_shuffles, with_row_key

# One random number per byte value, for the rolling hash.
GEAR = np.random.default_rng(11).integers(0, 1 << 32, 256, dtype=np.uint32)
# The hash covers 2**4 = 16 bytes.
DOUBLINGS = 4
# A chunk ends at a word whose hash is the smallest among so many on either side.
REACH = 3
MAX_CHUNK_WORDS = 32
# The shortest passage that counts as repeated.
MIN_WORDS = 51
# The chunks at a passage's edges still depend on what surrounds it, so its run of
# equal chunks is shorter: look at runs from so many words on, and so far around them.
MIN_RUN_WORDS = 12
EDGE_WORDS = 40
# Odd, so that its powers have inverses modulo 2**64.
MULTIPLIER = 0x9E3779B97F4A7C15

WORD = re.compile(rb"[^\x20\x09-\x0d]+")


def chunk_ends(joined: np.ndarray) -> np.ndarray:
    """Numbers of the words after which a chunk ends, for the bytes of space-joined words."""
    rolling = GEAR[joined]
    for level in range(DOUBLINGS):
        width = 1 << level
        rolling[width:] = rolling[width:] + (rolling[:-width] << np.uint32(width))
    hashes = rolling[np.append(np.flatnonzero(joined == 32), len(joined)) - 1].astype(np.int64)
    padded = np.pad(hashes, REACH, constant_values=1 << 33)
    smallest = np.ones(len(hashes), dtype=bool)
    for shift in range(1, REACH + 1):
        smallest &= hashes < padded[REACH - shift:len(padded) - REACH - shift]
        smallest &= hashes <= padded[REACH + shift:len(padded) - REACH + shift]
    ends = np.flatnonzero(smallest) + 1
    # Text without a smallest hash, such as one word over and over, is cut by length.
    edges = np.unique(np.concatenate([[0], ends, [len(hashes)]]))
    long = np.flatnonzero(np.diff(edges) > MAX_CHUNK_WORDS)
    extra = [np.arange(edges[k] + MAX_CHUNK_WORDS, edges[k + 1], MAX_CHUNK_WORDS) for k in long]
    return np.unique(np.concatenate([edges[1:], *extra])).astype(np.int64)


def chunks(text: bytes) -> tuple[list[dict]]:
    """Digest, first word and number of words of each chunk of a UTF-8 text."""
    words = text.split()
    if not words:
        return ([],)
    joined = b" ".join(words)
    data = np.frombuffer(joined, dtype=np.uint8)
    ends = chunk_ends(data)
    starts = np.append(0, ends[:-1])
    at = np.concatenate([[0], np.flatnonzero(data == 32) + 1, [len(data) + 1]])
    return ([{"digest": xxhash.xxh3_64_intdigest(joined[a:b]) - (1 << 63), "first": first, "words": count}
             for a, b, first, count in zip(at[starts].tolist(), (at[ends] - 1).tolist(),
                                           starts.tolist(), (ends - starts).tolist())],)


def window_hashes(words: list[bytes], size: int) -> np.ndarray:
    """One signed number per window of ``size`` words, equal for equal windows."""
    count = len(words) - size + 1
    if count <= 0:
        return np.empty(0, dtype=np.int64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    powers, inverses = (np.cumprod(np.full(len(words), factor, dtype=np.uint64))
                        for factor in (MULTIPLIER, pow(MULTIPLIER, -1, 1 << 64)))
    sums = np.append(np.uint64(0), np.cumsum(hashes * powers))
    return ((sums[size:] - sums[:count]) * inverses[:count]).view(np.int64)


def windows_around(text: bytes, runs: list[dict], size: int) -> list[dict]:
    """First word and hashes of the windows around each of the sorted ``runs``, none twice."""
    words, found, done = text.split(), [], 0
    for run in runs:
        first = max(done, run["first"] - EDGE_WORDS)
        hashes = window_hashes(words[first:run["last"] + EDGE_WORDS], size)
        if len(hashes):
            found.append({"at": first, "hashes": hashes})
            done = first + len(hashes)
    return found


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text",
                      min_words: int = MIN_WORDS) -> DataFrame:
    """``ROW``, ``key``, ``holder``, ``first`` and ``last`` word (exclusive) of every repeated passage.

    A passage has at least ``min_words`` words, each in a window of so many
    words that ``holder`` has too; ``holder`` is the smallest key that does, so
    the first document keeps its passages.  Passages with different holders may
    overlap.  Repeats inside one document do not count.  Null and empty texts
    have no passages; rows without a key neither lose nor own any; rows that
    repeat a key count as one document.
    """
    rows = with_row_key(docs.where(F.col(key).isNotNull() & F.col(text).isNotNull()), key, text).select(
        F.col(key).alias("__key"), F.col(text).alias("__text"), *ROW)
    with short_lived_shuffles(docs.sparkSession):
        pieces = saved(map_texts(
            rows.withColumn("twin", F.unhex(F.md5("__text"))), lambda: chunks,
            "chunks array<struct<digest: bigint, first: int, words: int>>", "__text", (*ROW, "__key", "twin")), "chunks")
        copies = saved(later_copies(pieces), "copies")
        found = saved(passages_of(rows, saved(candidate_runs(pieces.join(copies, ROW, "left_anti")), "runs"), min_words),
                      "passages")
        return saved(found.unionByName(passages_of_copies(copies, found, min_words)), "passages").select(
            F.col("__key").cast("string").alias("__id"), "__hash", F.col("__key").alias(key), "holder", "first", "last")


def later_copies(pieces: DataFrame) -> DataFrame:
    """Documents whose whole text an earlier one has too, with that one's key as ``original`` and their length."""
    originals = (pieces.groupBy("twin").agg(F.min("__key").alias("original"), F.max("__key").alias("latest"))
                 .where("original < latest").drop("latest"))
    length = F.coalesce(F.try_element_at("chunks", F.lit(-1))["first"] + F.try_element_at("chunks", F.lit(-1))["words"],
                        F.lit(0))
    return (pieces.select(*ROW, "__key", "twin", length.alias("words")).join(originals, "twin")
            .where("__key > original").drop("twin").distinct())


def candidate_runs(pieces: DataFrame) -> DataFrame:
    """``ROW`` and ``runs`` of neighbouring chunks that other documents hold too."""
    own = pieces.select("__key", "__hash", F.inline("chunks"))
    found = (own.join(shared_by_documents(own.select("__key", "digest"), "digest"), "digest", "left_semi")
             .select("__key", "__hash", "first", "words").distinct())
    along = Window.partitionBy("__key", "__hash").orderBy("first")
    # Chunks that follow each other have the same first word less the words before.
    return (found.withColumn("run", F.col("first") + F.col("words") - F.sum("words").over(along))
            .groupBy("__key", "__hash", "run")
            .agg(F.min("first").alias("first"), F.max(F.col("first") + F.col("words")).alias("last"))
            .where(F.col("last") - F.col("first") >= MIN_RUN_WORDS)
            .groupBy("__key", "__hash").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("runs"))
            .select(F.col("__key").cast("string").alias("__id"), "__hash", "runs"))


def passages_of(rows: DataFrame, runs: DataFrame, min_words: int) -> DataFrame:
    """``(__key, __hash, holder, first, last)``: the exact passages around the ``runs`` of ``rows``."""
    def look(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("at", pa.int32()), ("hashes", pa.list_(pa.int64()))]))
        for batch in batches:
            made = [windows_around(t.as_py().encode(), r.as_py(), min_words)
                    for t, r in zip(batch.column(2), batch.column(3))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(made, kind)], ["__key", "__hash", "areas"])

    kind = rows.schema["__key"].dataType.simpleString()
    areas = saved(rows.join(runs, ROW).select("__key", "__hash", "__text", "runs").mapInArrow(
        look, f"__key {kind}, __hash bigint, areas array<struct<at: int, hashes: array<bigint>>>"), "windows")
    windows = (areas.select("__key", "__hash", F.inline("areas"))
               .select("__key", "__hash", "at", F.posexplode("hashes").alias("step", "window"))
               .select("__key", "__hash", (F.col("at") + F.col("step")).alias("at"), "window"))
    held = (windows.join(shared_by_documents(windows.select("__key", "window"), "window"), "window")
            .where("__key > holder").select("__key", "__hash", "holder", "at"))
    # Windows that follow each other make one passage; rows that repeat have equal ones.
    steps = F.dense_rank().over(Window.partitionBy("__key", "__hash", "holder").orderBy("at"))
    return (held.withColumn("run", F.col("at") - steps).groupBy("__key", "__hash", "holder", "run")
            .agg(F.min("at").alias("first"), (F.max("at") + min_words).alias("last")).drop("run"))


def passages_of_copies(copies: DataFrame, found: DataFrame, min_words: int) -> DataFrame:
    """The passages of :func:`later_copies`: those of the original, and the rest from the original itself."""
    known = (found.groupBy(F.col("__key").alias("original"), "__hash")
             .agg(F.sort_array(F.collect_list(F.struct("first", "last", "holder"))).alias("known")))

    def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [[*(spans or []), *({"first": first, "last": last, "holder": original} for first, last in
                                       uncovered(spans or [], words, min_words))]
                    for spans, words, original in zip(*(batch[c].to_pylist() for c in ("known", "words", "original")))]
            yield pa.RecordBatch.from_arrays(
                [batch["__key"], batch["__hash"], pa.array(made, batch["known"].type)], ["__key", "__hash", "known"])

    kinds = {name: found.schema[name].dataType.simpleString() for name in found.columns}
    return (copies.join(known, ["original", "__hash"], "left").mapInArrow(
        fill, f"__key {kinds['__key']}, __hash bigint, "
              f"known array<struct<first: {kinds['first']}, last: {kinds['last']}, holder: {kinds['holder']}>>")
        .select("__key", "__hash", F.inline("known")).select(*found.columns))


def uncovered(spans: list[dict], words: int, size: int) -> list[tuple[int, int]]:
    """The parts of a text whose windows of ``size`` words lie in none of the sorted ``spans``."""
    found, at = [], 0
    for span in [*spans, {"first": words - size + 1, "last": words}]:
        if span["first"] > at:
            found.append((at, span["first"] + size - 1))
        at = max(at, span["last"] - size + 1)
    return found


def shared_by_documents(found: DataFrame, value: str) -> DataFrame:
    """Each ``value`` that rows with different ``__key`` have, with the smallest as ``holder``."""
    return (found.groupBy(value).agg(F.min("__key").alias("holder"), F.max("__key").alias("other"))
            .where("holder < other").drop("other"))


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut from their texts; all rows and columns stay.

    The first document that holds a passage keeps it.  A text that only repeats
    others becomes empty.
    """
    found = repeated_passages(docs, key, text).groupBy(*ROW).agg(
        F.sort_array(F.collect_list(F.struct("first", "last"))).alias("__cut"))
    joined = with_row_key(docs, key, text).join(found, ROW, "left")
    names = docs.columns
    schema = docs.schema

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [remove_words(t.as_py().encode(), spans.as_py()).decode() if spans.is_valid else t.as_py()
                     for t, spans in zip(batch.column(text), batch.column("__cut"))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, pa.string()) if name == text else batch.column(name) for name in names], names)

    return joined.select(*names, "__cut").mapInArrow(cut, schema)


def remove_words(text: bytes, spans: list[dict]) -> bytes:
    """``text`` without the words of the sorted ``spans`` and the white space after them."""
    places = [m.start() for m in WORD.finditer(text)] + [len(text)]
    kept, at = [], 0
    for span in spans:
        kept.append(text[at:places[span["first"]]])
        at = max(at, places[span["last"]])
    return b"".join([*kept, text[at:]])


def document_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every passage that repeats an earlier document, with that document's id."""
    return (repeated_passages(read_table(spark, base_dir, "documents"))
            .select("doc_id", F.col("holder").alias("first_doc_id"), F.col("first").alias("first_word"),
                    F.col("last").alias("end_word")))

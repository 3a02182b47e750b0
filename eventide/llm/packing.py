"""Packing documents into fixed-length training sequences along a similarity curve.

Documents become hashed token vectors, projected to a few dimensions.  Their
order along a Hilbert curve through that space keeps similar documents close,
so sequences filled in this order hold related text and need almost no padding.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.hilbert import hilbert_keys
from eventide.llm.tables import read_table, saved
from eventide.llm.tokens import WordTokenizer, vocabulary_path

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
# Token ids are hashed to so many vector components, projected to so many axes.
COMPONENTS = 256
AXES = 3
BITS = 16
SEED = 7


def curve_keys(documents: list[np.ndarray]) -> np.ndarray:
    """Hilbert position of each document, given its token ids."""
    vectors = np.array([np.bincount((ids * np.uint32(2654435761)) >> np.uint32(24), minlength=COMPONENTS)
                        for ids in documents], dtype=np.float64)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
    axes = np.random.default_rng(SEED).standard_normal((COMPONENTS, AXES))
    places = vectors @ (axes / np.linalg.norm(axes, axis=0))
    cells = np.clip((places + 1) / 2 * (1 << BITS), 0, (1 << BITS) - 1)
    return hilbert_keys(cells.astype(np.int64), BITS)


def tokenised(docs: DataFrame, key: str = "doc_id", text: str = "text",
              vocabulary: str | None = None) -> DataFrame:
    """``(key, curve, ids)`` per row: token ids with an end mark, as 16-bit numbers."""
    path = vocabulary or vocabulary_path()
    source = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("__text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(path)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                found = [np.append(tokenizer.encode(t.as_py()), np.uint32(END_OF_DOCUMENT))
                         for t in part.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(curve_keys(found)),
                     pa.array([ids.astype("<u2").tobytes() for ids in found], pa.binary())],
                    [key, "curve", "ids"])

    return source.mapInArrow(run, f"`{key}` {source.schema[0].dataType.simpleString()}, curve bigint, ids binary")


def pack(tokens: DataFrame, key: str = "doc_id", length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of documents laid into sequences of ``length`` tokens.

    Takes the rows of :func:`tokenised`.  Each range of the curve is filled
    without gaps; only its last sequence can be short.  Columns: ``key``,
    ``start`` (ids of the document before the piece), ``length``, ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id``, ``offset``.
    """
    kind = tokens.schema[key].dataType.simpleString()
    names = [key, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    ordered = tokens.repartitionByRange("curve", key).sortWithinPartitions("curve", key)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled, first = 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                rows, begins, ids, totals, places = [], [], [], [], []
                for row, raw in enumerate(part.column(1)):
                    found = np.frombuffer(raw.as_py(), dtype="<u2").astype("<u4")
                    cuts = np.arange(-(filled % length), len(found), length).clip(0).tolist()
                    rows += [row] * len(cuts)
                    begins += cuts
                    ids += [found[b:e] for b, e in zip(cuts, [*cuts[1:], len(found)])]
                    totals += [len(found)] * len(cuts)
                    places += [filled + b for b in cuts]
                    filled += len(found)
                where = np.array(places)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows)), pa.array(begins, pa.int64()),
                     pa.array([len(i) for i in ids], pa.int64()), pa.array([i.tobytes() for i in ids], pa.binary()),
                     pa.array(totals, pa.int64()), pa.array(first + where // length), pa.array(where % length)],
                    names)

    return ordered.select(key, "ids").mapInArrow(
        run, f"`{key}` {kind}, start bigint, length bigint, ids binary,"
             " doc_tokens bigint, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, key: str = "doc_id", text: str = "text",
                   length: int = SEQUENCE_TOKENS, vocabulary: str | None = None) -> DataFrame:
    """All ``docs`` tokenised and packed, as :func:`pack` returns it.

    A null or empty text is its end mark alone; a long text spans as many
    sequences as it needs; rows that repeat are packed each; rows without a key
    are packed like others.  Extra columns are ignored.
    """
    return pack(saved(tokenised(docs, key, text, vocabulary), "tokens"), key, length)


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every piece of every document with its place in the packed sequences."""
    return (pack_documents(read_table(spark, base_dir, "documents"))
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                    "sequence_id", "offset"))

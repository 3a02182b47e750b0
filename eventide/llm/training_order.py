"""Writing token sequences to disk in the shuffled order in which training reads them.

A keyed permutation gives every sequence its place in the global order without
a sort or a table of random numbers.  Places are cut into shards of equal
size, each a file of fixed-length records, so any step of the training finds
its record by arithmetic and a restarted run reads on where it stopped.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tables import read_table, saved
from eventide.llm.tokens import WordTokenizer, vocabulary_path
from eventide.session import new_run_dir

SEQUENCE_TOKENS = 2048
# The vocabulary's own mark for the end of a text; it also fills the last sequence of a task.
END_OF_TEXT = 49407
SHARD_SEQUENCES = 4096
ORDER_KEY = 20260101
ROUNDS = 4
# Each record starts with the number of its tokens that are text.
COUNT_BYTES = 4
# Spark's text writer ends every record with this byte.
RECORD_END = "\n"


def permuted(numbers: np.ndarray, size: int, key: int = ORDER_KEY) -> np.ndarray:
    """Places of ``numbers`` in a keyed permutation of ``range(size)``.

    A Feistel network permutes the smallest range of an even number of bits
    that holds ``size``; places outside are permuted again until they fall
    inside, which keeps the mapping one to one.
    """
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    keys = np.random.default_rng(key).integers(0, 1 << 63, ROUNDS, dtype=np.uint64)
    places = numbers.astype(np.uint64)
    moving = np.ones(len(places), dtype=bool)
    while moving.any():
        left, right = places[moving] >> np.uint64(half), places[moving] & mask
        for round_key in keys:
            mixed = (right ^ round_key) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ mixed >> np.uint64(31)) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ mixed >> np.uint64(32) & mask
        places[moving] = left << np.uint64(half) | right
        moving[moving] = places[moving] >= size
    return places.astype(np.int64)


def sequences(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = SEQUENCE_TOKENS,
              vocabulary: str | None = None) -> DataFrame:
    """``(task, number, used, tokens)``: the texts of each task in a row, cut into equal sequences.

    Each document ends with an end mark; a null text is its end mark alone, and
    rows that repeat are written each.  The first ``used`` tokens are text; only
    a task's last sequence has others.  Tokens are little-endian unsigned 16-bit
    numbers.  Extra columns are ignored, and no documents give no sequences.
    """
    path = vocabulary or vocabulary_path()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, task, number = WordTokenizer(path), TaskContext.get().partitionId(), 0

        def batch_of(rows: np.ndarray, used: int = length) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([task] * len(rows), pa.int32()), pa.array(np.arange(number, number + len(rows))),
                 pa.array([used] * len(rows), pa.int32()), pa.array([r.tobytes() for r in rows], pa.binary())],
                ["task", "number", "used", "tokens"])

        rest = np.empty(0, "<u2")
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                found = [rest]
                for value in batch.column(0).slice(at, 512):
                    found += [tokenizer.encode(value.as_py()).astype("<u2"), np.array([END_OF_TEXT], "<u2")]
                stream = np.concatenate(found)
                full = len(stream) // length
                rest = stream[full * length:]
                yield batch_of(stream[:full * length].reshape(full, length))
                number += full
        if len(rest):
            yield batch_of(np.pad(rest, (0, length - len(rest)), constant_values=END_OF_TEXT)[None], len(rest))

    return (docs.select(F.coalesce(F.col(text), F.lit("")).cast("binary"))
            .mapInArrow(run, "task int, number bigint, used int, tokens binary"))


def write_in_order(rows: DataFrame, path: str, key: int = ORDER_KEY,
                   shard_sequences: int = SHARD_SEQUENCES) -> int:
    """Write the rows of :func:`sequences` to shards below ``path``; returns their number.

    Shard ``k`` is the part file numbered ``k`` and holds the places from
    ``k * shard_sequences`` on, one record per place.  The same rows and key
    give the same files, so a lost task writes its shard again.
    """
    counts = {r["task"]: r["n"] for r in rows.groupBy("task").agg(F.count("*").alias("n")).collect()}
    total = sum(counts.values())
    before = dict(zip(sorted(counts), np.cumsum([0, *(counts[t] for t in sorted(counts))]).tolist()))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tasks = np.array([before[t] for t in batch.column(0).to_pylist()], dtype=np.int64)
            places = permuted(tasks + batch.column(1).to_numpy(), total, key)
            records = [used.to_bytes(COUNT_BYTES, "little") + tokens
                       for used, tokens in zip(batch["used"].to_pylist(), batch["tokens"].to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(records, pa.binary())], ["place", "record"])

    shards = max(1, -(-total // shard_sequences))
    (rows.mapInArrow(place, "place bigint, record binary")
     .repartitionById(shards, F.expr(f"cast(place div {shard_sequences} as int)"))
     .sortWithinPartitions("place").select(F.col("record").cast("string").alias("value"))
     .write.option("lineSep", RECORD_END).text(path))
    return total


def read_shards(spark: SparkSession, path: str, length: int = SEQUENCE_TOKENS,
                shard_sequences: int = SHARD_SEQUENCES, start: int = 0) -> DataFrame:
    """``(place, used, tokens)`` of the shards below ``path``, from the place ``start`` on."""
    stride = COUNT_BYTES + 2 * length + len(RECORD_END)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = content.as_py()
                first = shard * shard_sequences
                skip = max(0, start - first)
                for at in range(skip, len(data) // stride, 256):
                    steps = range(at, min(at + 256, len(data) // stride))
                    records = [data[s * stride:(s + 1) * stride - len(RECORD_END)] for s in steps]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([first + s for s in steps], pa.int64()),
                         pa.array([int.from_bytes(r[:COUNT_BYTES], "little") for r in records], pa.int32()),
                         pa.array([r[COUNT_BYTES:] for r in records], pa.binary())], ["place", "used", "tokens"])

    number = F.regexp_extract("path", r"part-(\d+)", 1).cast("int")
    files = spark.read.format("binaryFile").load(path).select(number.alias("shard"), "content")
    return (files.where(F.col("shard") >= start // shard_sequences)
            .mapInArrow(run, "place bigint, used int, tokens binary"))


def training_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as token sequences in training order, written to shards and read back."""
    path = new_run_dir(spark, "training_order")
    write_in_order(saved(sequences(read_table(spark, base_dir, "documents")), "sequences"), path)
    return read_shards(spark, path).select(
        "place", "used", F.crc32("tokens").alias("tokens_crc32"), "tokens")

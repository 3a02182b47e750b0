"""Mixing sources to target weights, as a plan of which words go where.

Each source's words, document after document, are packed into blocks of a
fixed length.  Every output shard draws how many of its slots each source
fills from a multinomial distribution; a source's slots count through pseudo-
random permutations of its blocks, one per pass, so each block is used equally
often and any shard can be made on its own.  Slots and blocks meet by index.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.numbering import with_total_before
from eventide.llm.tables import ROW, read_table, saved, with_row_key
from eventide.llm.training_order import permuted

BLOCK_WORDS = 128
SHARD_BLOCKS = 8192
# Sources in the order of their names weigh so much, over and over.
WEIGHTS = (1, 2, 3)
# No source is read more often than this.
MAX_PASSES = 3
SEED = 20260301
WORD = r"[^\x20\x09-\x0D]+"
SLOT = "shard bigint, slot int, source int, block bigint"


class Mixture(NamedTuple):
    """What :func:`mixture` returns."""

    documents: DataFrame
    spans: DataFrame


class Shares(NamedTuple):
    """Sizes and targets in words, and blocks and slots, of the sources in their order."""

    names: list[str | None]
    sizes: np.ndarray
    targets: np.ndarray
    blocks: np.ndarray
    slots: np.ndarray


def targets(sizes: np.ndarray, weights: np.ndarray, passes: int = MAX_PASSES) -> np.ndarray:
    """Words to take per source: all ``sizes`` together, shared by weight, none above ``passes`` times its size."""
    sizes, weights = sizes.astype(float), weights.astype(float)
    found, free = np.zeros(len(sizes)), np.ones(len(sizes), dtype=bool)
    while free.any():
        found[free] = (sizes.sum() - found[~free].sum()) * weights[free] / weights[free].sum()
        full = free & (found >= passes * sizes)
        if not full.any():
            break
        found[full] = passes * sizes[full]
        free &= ~full
    return found


def shares(rows: DataFrame, weights: tuple[float, ...] = WEIGHTS, block_words: int = BLOCK_WORDS) -> Shares:
    """The plan for all sources; one line per source reaches the driver."""
    lines = rows.groupBy("source").agg(F.sum("size").alias("size")).collect()
    lines.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = np.array([r["size"] for r in lines], dtype=np.int64)
    wanted = targets(sizes, np.resize(weights, len(lines)))
    blocks = -(-sizes // block_words)
    slots = np.minimum(np.rint(wanted * blocks / np.maximum(sizes, 1)).astype(np.int64), MAX_PASSES * blocks)
    return Shares([r["source"] for r in lines], sizes, wanted, blocks, slots)


def drawn(spark: SparkSession, slots: np.ndarray, shard_blocks: int = SHARD_BLOCKS, seed: int = SEED) -> DataFrame:
    """``(shard, source, first, count)``: each shard's multinomial draw, ``first`` being the source's first slot there."""
    total = int(slots.sum())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column(0).to_pylist():
                size = min(shard_blocks, total - shard * shard_blocks)
                counts = np.random.default_rng([seed, shard]).multinomial(size, slots / total)
                some = np.flatnonzero(counts)
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array([shard] * len(some), pa.int64()), "source": pa.array(some, pa.int32()),
                    "first": pa.array((np.cumsum(counts) - counts)[some], pa.int32()),
                    "count": pa.array(counts[some], pa.int32())})

    return spark.range(-(-total // shard_blocks)).mapInArrow(run, "shard bigint, source int, first int, count int")


def balanced(sources: np.ndarray, numbers: np.ndarray, draws: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(source, number)`` after slots drawn beyond a source's share went to sources drawn too seldom.

    ``draws`` and ``slots`` count what each source drew and what it should have.
    """
    more, less = np.maximum(draws - slots, 0), np.maximum(slots - draws, 0)
    over = numbers >= slots[sources]
    surplus = (np.cumsum(more) - more)[sources] + numbers - slots[sources]
    taker = np.where(over, np.searchsorted(np.cumsum(less), surplus, side="right"), sources)
    taker = np.minimum(taker, len(slots) - 1)
    return taker, np.where(over, draws[taker] + surplus - (np.cumsum(less) - less)[taker], numbers)


def filled_slots(spark: SparkSession, plan: Shares, shard_blocks: int = SHARD_BLOCKS, seed: int = SEED) -> DataFrame:
    """``SLOT``: the block of a source that each slot of each shard takes."""
    total = int(plan.slots.sum())
    if not total:
        return spark.createDataFrame([], SLOT)
    # Before a source's numbers are known, its draws in all earlier shards are added up.
    draws = saved(with_total_before(drawn(spark, plan.slots, shard_blocks, seed), "source", ["shard"],
                                    F.col("count"), "before"), "draws")
    counts = np.zeros(len(plan.slots), dtype=np.int64)
    for line in draws.groupBy("source").agg(F.sum("count").alias("n")).collect():
        counts[line["source"]] = line["n"]

    def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                steps = np.arange(row["count"])
                source, number = balanced(np.full(len(steps), row["source"]), row["before"] + steps, counts, plan.slots)
                passes, block = np.divmod(number, plan.blocks[source])
                for key in set(zip(source.tolist(), passes.tolist())):
                    same = (source == key[0]) & (passes == key[1])
                    block[same] = permuted(block[same], int(plan.blocks[key[0]]), [seed, *key])
                size = min(shard_blocks, total - row["shard"] * shard_blocks)
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array([row["shard"]] * len(steps), pa.int64()),
                    "slot": pa.array(permuted(row["first"] + steps, size, [seed, row["shard"]]), pa.int32()),
                    "source": pa.array(source, pa.int32()), "block": pa.array(block, pa.int64())})

    return draws.select("shard", "source", "first", "count", "before").mapInArrow(fill, SLOT)


def mixture(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
            weights: tuple[float, ...] = WEIGHTS, block_words: int = BLOCK_WORDS,
            shard_blocks: int = SHARD_BLOCKS, seed: int = SEED) -> Mixture:
    """A mix of all sources as large as ``docs``, and the documents it draws from.

    ``documents`` has one line per row of ``docs``: ``ROW``, ``row``, ``key``,
    ``size`` in words, and its source's ``source_size`` and ``target``.
    ``spans`` says which words stand where: ``shard``, ``slot``, ``at`` (the
    place in the slot), ``ROW``, ``row``, ``key``, ``first`` (the document's
    words before) and ``words``.

    Sources are ordered by name, null last, and weigh ``weights`` in turn.  A
    source takes what its target says to within a block, and no word more than
    ``MAX_PASSES`` times.  Null texts have no words.  The mix depends on the
    rows and the seed alone, not on how they are dealt out; rows that repeat
    count each, and extra columns are ignored.
    """
    named = with_row_key(docs, key, text).select(
        *ROW, F.col(key).alias("key"), F.col(source).cast("string").alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"))
    rows = saved(named, "sizes")
    plan = shares(rows, weights, block_words)
    lines = rows.sparkSession.createDataFrame(
        [(name, k, int(plan.sizes[k]), float(plan.targets[k])) for k, name in enumerate(plan.names)],
        "name string, number int, source_size bigint, target double")
    starts = with_total_before(
        rows.join(F.broadcast(lines), rows.source.eqNullSafe(lines.name)).drop("name", "source"),
        "number", ["key", *ROW], F.col("size"), "start").withColumn("row", F.monotonically_increasing_id())
    documents = saved(starts, "mixed_documents")
    pieces = documents.where("size > 0").select(
        "number", *ROW, "row", "key", "start", "size",
        F.explode(F.expr(f"sequence(start div {block_words}, (start + size - 1) div {block_words})")).alias("block"))
    cut = pieces.select(
        F.col("number").alias("source"), "block", *ROW, "row", "key",
        F.greatest(F.col("start") - F.col("block") * block_words, F.lit(0)).alias("at"),
        F.greatest(F.col("block") * block_words - F.col("start"), F.lit(0)).alias("first"),
        (F.least((F.col("block") + 1) * block_words, F.col("start") + F.col("size"))
         - F.greatest(F.col("block") * block_words, F.col("start"))).alias("words"))
    slots = filled_slots(rows.sparkSession, plan, shard_blocks, seed)
    # Both sides are much larger than the files they are made from, so neither may be broadcast.
    spans = slots.join(cut.hint("merge"), ["source", "block"]).select("shard", "slot", "at", *ROW, "row", "key", "first", "words")
    return Mixture(documents.select(*ROW, "row", F.col("key").alias(key), "size", "source_size", "target"),
                   spans.withColumnRenamed("key", key))


def mixed_texts(docs: DataFrame, spans: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(shard, slot, text)``: the words of every slot of :func:`mixture`, joined by spaces."""
    texts = with_row_key(docs, key, text).select(*ROW, F.col(text).alias("text")).dropDuplicates(ROW)
    wanted = spans.groupBy(*ROW).agg(F.collect_list(F.struct("shard", "slot", "at", "first", "words")).alias("cuts"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value, cuts in zip(batch.column(0), batch.column(1)):
                words, places = value.as_py().encode().split(), cuts.as_py()
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array([c["shard"] for c in places], pa.int64()),
                    "slot": pa.array([c["slot"] for c in places], pa.int32()),
                    "at": pa.array([c["at"] for c in places], pa.int64()),
                    "piece": pa.array([b" ".join(words[c["first"]:c["first"] + c["words"]]).decode()
                                       for c in places], pa.string())})

    return (texts.join(wanted, ROW).select("text", "cuts")
            .mapInArrow(cut, "shard bigint, slot int, at bigint, piece string").groupBy("shard", "slot")
            .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "piece"))),
                                          lambda piece: piece["piece"]), " ").alias("text")))


def document_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its source's size and target, and how many of its words the mix takes."""
    mixed = mixture(read_table(spark, base_dir, "documents"))
    taken = mixed.spans.groupBy("row").agg(F.sum("words").alias("taken"))
    return mixed.documents.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))

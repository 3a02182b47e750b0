"""Hard negatives: for each anchor and positive, the nearest rows of other labels just below the positive.

All rows lie in the leaves of a multiway hyperplane tree, and neighbouring
leaves form blocks.  A search first looks into the anchor's own block, which
narrows its windows of scores, and then compares every row of the blocks that
the windows still reach, so results are exact whatever the tree looks like.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.hyperplane_tree import HyperplaneTree
from eventide.llm.tables import read_table, saved

POSITIVES = 5
NEGATIVES = 5
# A negative has at least so many hundredths of its positive's score, and no more than all of it.
LEAST_PERCENT = 80
# Vectors are compared in whole steps of 1/256, so that scores are exact.
STEPS = 256
# The tree is fitted on so many rows at most, aims at one leaf per block, of LEAF_ROWS at least, and has about
# MAX_LEAVES at most.
SAMPLE_ROWS = 16_384
LEAF_ROWS = 512
MAX_LEAVES = 2048
# Rows are compared in blocks: about BLOCKS of them, and more once each would hold over PART_ROWS rows.
# Every block meets at most about BATCH_ANCHORS anchors at a time.
BLOCKS = 128
PART_ROWS = 65_536
BATCH_ANCHORS = 65_536
# Copies of anchors that leave a task in one batch, and scores that are held at once.
COPIES = 8192
SCORES = 1 << 22
LOWEST, HIGHEST = -(1 << 62), 1 << 62

WINDOWS = "windows array<struct<low: bigint, high: bigint>>"


def usable(rows: DataFrame, key: str, vector: str, label: Column) -> DataFrame:
    """``(id, label, vector)`` of the rows that take part, ``vector`` in whole steps.

    Rows without id or label, with a null or non-finite component, or with
    another vector length than most don't.  Of rows that share an id, the one
    with the smallest label and vector counts.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(F.col(vector).cast("array<double>"), lambda x: F.floor(x * STEPS).cast("bigint"))
    kept = (rows.select(F.col(key).cast("bigint").alias("id"), label.cast("bigint").alias("label"),
                        F.when(finite, whole).alias("vector"))
            .where("id is not null and label is not null and vector is not null and size(vector) > 0")
            .groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"))
    rows = saved(kept, "vectors")
    usual = (rows.groupBy(F.size("vector").alias("n"))
             .agg(F.count("*").alias("rows"), F.min(F.array_min("vector")).alias("least"),
                  F.max(F.array_max("vector")).alias("most"))
             .orderBy(F.desc("rows"), "n").first())
    if usual is None:
        return rows
    # The smallest type that holds every component: vectors are most of what is moved.
    kind = next(name for name, bits in (("smallint", 15), ("int", 31), ("bigint", 63))
                if -(1 << bits) <= usual["least"] and usual["most"] < 1 << bits)
    return rows.where(F.size("vector") == usual["n"]).withColumn("vector", F.col("vector").cast(f"array<{kind}>"))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as a matrix of integers."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of whole vectors; those beyond ``HIGHEST`` are held there."""
    bound = largest(left) * largest(right) * left.shape[1]
    for kind, exact in ((np.float32, 1 << 24), (np.float64, 1 << 53)):
        if bound < exact:
            return left.astype(kind, copy=False) @ right.astype(kind, copy=False).T
    return np.clip(left.astype(object) @ right.astype(object).T, LOWEST, HIGHEST).astype(np.int64)


def largest(vectors: np.ndarray) -> float:
    """The largest absolute component."""
    return max(-float(vectors.min(initial=0)), float(vectors.max(initial=0)))


def blocks_of(sizes: dict[int, int], rows: int) -> dict[int, tuple[int, int]]:
    """``(block, parts)`` of each leaf, given the number of rows per leaf.

    Neighbouring leaves share a block while it holds at most ``rows`` rows; a
    larger leaf has a block of its own, cut into parts.
    """
    found, block, held = {}, 0, 0
    for leaf, size in sorted(sizes.items()):
        if held and held + size > rows:
            block, held = block + 1, 0
        held += size
        found[leaf] = block, -(-size // rows)
    return found


def indexed(rows: DataFrame) -> tuple[DataFrame, HyperplaneTree, dict[int, tuple[int, int]]]:
    """``rows`` with their ``leaf``, ``block`` and ``part``, the tree with its ranges, and :func:`blocks_of`."""
    total = rows.count()
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").toArrow()
    size = min(PART_ROWS, max(LEAF_ROWS, total // BLOCKS))
    leaves = min(MAX_LEAVES, max(1, total // size))
    points = matrix(sample["vector"]).astype(float) if total else np.empty((0, 1))
    tree = HyperplaneTree(points, max(1, len(points) // leaves))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.append_column("leaf", pa.array(tree.leaf_of(matrix(batch["vector"]).astype(float))))

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and (found := tree.ranges(matrix(batch["vector"]).astype(float))):
                yield pa.RecordBatch.from_pylist(found)

    fields = f"id bigint, label bigint, vector {dict(rows.dtypes)['vector']}, leaf int"
    placed = saved(rows.mapInArrow(place, fields), "leaves")
    # One line per node, split point and subtree, whatever the number of rows.
    tree.learn([line.asDict() for line in placed.mapInArrow(
        measure, "node bigint, point bigint, below bigint, near double, far double, short double, long double")
        .groupBy("node", "point", "below").agg(*(getattr(F, how)(name).alias(name) for how, name in (
            ("min", "near"), ("max", "far"), ("min", "short"), ("max", "long")))).collect()])
    # One line per leaf.
    sizes = {line["leaf"]: line["count"] for line in placed.groupBy("leaf").count().collect()}
    blocks = blocks_of(sizes, size)
    lines = rows.sparkSession.createDataFrame([(leaf, *place) for leaf, place in blocks.items()],
                                              "leaf int, block int, parts int")
    return (placed.join(F.broadcast(lines), "leaf")
            .withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int")).drop("parts"), tree, blocks)


def copied(anchors: pa.RecordBatch, number: np.ndarray, block: np.ndarray, part: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Row ``number`` of ``anchors`` for each ``block`` and ``part``, at most ``COPIES`` rows at a time."""
    for at in range(0, len(number), COPIES):
        some = slice(at, at + COPIES)
        yield (anchors.take(pa.array(number[some])).append_column("block", pa.array(block[some].astype(np.int32)))
               .append_column("part", pa.array(part[some].astype(np.int32))))


class Search:
    """Searches for the best rows of given windows over all rows of an index."""

    def __init__(self, rows: DataFrame) -> None:
        self.rows, self.tree, self.blocks = indexed(rows)

    def best(self, anchors: DataFrame, same_label: bool, count: int) -> DataFrame:
        """``(id, window, rank, found, score)``: the ``count`` best other rows in each window of ``anchors``.

        ``anchors`` are rows of the index with ``WINDOWS``.  Higher scores come first, ties by smaller id.
        """
        batches = -(-anchors.count() // BATCH_ANCHORS) or 1
        most = anchors.groupBy("block").count().agg(F.max("count")).first()[0] or 0
        own = saved(self._compared(anchors, True, same_label, count, -(-most // BATCH_ANCHORS) or 1), "own_block")
        # Where the own block has enough, the rest must be at least as good.
        least = (own.groupBy("id", "window").agg(F.sort_array(F.collect_list("score"), False).alias("scores"))
                 .where(F.size("scores") >= count)
                 .groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct(
                     "window", F.col("scores")[count - 1]))).alias("least")))
        narrowed = anchors.join(least, "id", "left").withColumn("windows", F.transform("windows", lambda w, k: F.struct(
            F.greatest(w["low"], F.col("least")[k]).alias("low"), w["high"].alias("high")))).drop("least")
        found = own.union(self._compared(narrowed, False, same_label, count, batches))
        order = Window.partitionBy("id", "window").orderBy(F.desc("score"), "found")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    def _compared(self, anchors: DataFrame, own: bool, same_label: bool, count: int, batches: int) -> DataFrame:
        """The best rows of each anchor's own block, or of every other block that its windows reach."""
        tree = self.tree
        # Leaves without rows lead nowhere.
        block_of = np.full(tree.leaves, -1)
        parts_of = np.zeros(max((block for block, _ in self.blocks.values()), default=0) + 1, dtype=np.int64)
        for leaf, (block, parts) in self.blocks.items():
            block_of[leaf] = block
            parts_of[block] = max(parts_of[block], parts)

        def route(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in rows:
                for at in range(0, batch.num_rows, 256):
                    some = batch.slice(at, 256)
                    home = block_of[some["leaf"].to_numpy()]
                    if own:
                        number, block = np.arange(len(home)), home
                    else:
                        number, leaf = tree.reached(matrix(some["vector"]).astype(float), *windows_of(some["windows"]))
                        reached = np.zeros((len(home), len(parts_of)), dtype=bool)
                        full = block_of[leaf] >= 0
                        reached[number[full], block_of[leaf[full]]] = True
                        reached[np.arange(len(home)), home] = False
                        number, block = np.nonzero(reached)
                    copies = parts_of[block]
                    last = np.cumsum(copies)
                    yield from copied(some.drop_columns("leaf"), np.repeat(number, copies), np.repeat(block, copies),
                                      np.arange(copies.sum()) - np.repeat(last - copies, copies))

        def compare(rows: pa.Table, asked: pa.Table) -> pa.Table:
            return best_in_windows(rows, asked, same_label, count)

        block = ["block", "part", "batch"]
        vector = f"vector {dict(anchors.dtypes)['vector']}"
        asked = (anchors.select("id", "label", "vector", "leaf", "windows").mapInArrow(
            route, f"id bigint, label bigint, {vector}, {WINDOWS}, block int, part int")
            .withColumn("batch", F.pmod(F.xxhash64("id"), F.lit(batches)).cast("int")))
        rows = self.rows.drop("leaf").withColumn("batch", F.explode(F.sequence(F.lit(0), F.lit(batches - 1))))
        return (rows.groupBy(*block).cogroup(asked.groupBy(*block))
                .applyInArrow(compare, "id bigint, window int, found bigint, score bigint"))


def windows_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper ends of the windows, one per column; shorter lists end with impossible windows."""
    lists = column.to_pylist()
    width = max([1, *map(len, lists)])
    ends = np.full((2, len(lists), width), [[[HIGHEST]], [[LOWEST]]], dtype=np.int64)
    for number, windows in enumerate(lists):
        for k, window in enumerate(windows):
            ends[:, number, k] = window["low"], window["high"]
    return ends[0], ends[1]


def best_in_windows(rows: pa.Table, asked: pa.Table, same_label: bool, count: int) -> pa.Table:
    """The ``count`` best of ``rows`` in each window of each row of ``asked``."""
    found = [(np.empty(0, np.int64),) * 4]
    if len(rows) and len(asked):
        rows = rows.sort_by("id")
        ids, labels, vectors = rows["id"].to_numpy(), rows["label"].to_numpy(), matrix(rows["vector"])
        step = max(1, SCORES // len(rows))
        for at in range(0, len(asked), step):
            some = asked.slice(at, step)
            lowest, highest = windows_of(some["windows"].combine_chunks())
            scores = products(matrix(some["vector"]), vectors)
            fits = scores >= lowest.min(axis=1)[:, None]
            fits &= (labels == some["label"].to_numpy()[:, None]) == same_label
            for number, own in enumerate(some["id"].to_pylist()):
                places = np.flatnonzero(fits[number])
                places = places[ids[places] != own]
                if not len(places):
                    continue
                values = scores[number, places].astype(np.int64)
                order = np.argsort(-values, kind="stable")
                places, values = places[order], values[order]
                for window, (low, high) in enumerate(zip(lowest[number], highest[number])):
                    first = np.searchsorted(-values, -high)
                    best = slice(first, min(first + count, np.searchsorted(-values, -low, side="right")))
                    found.append((np.full(len(places[best]), own), np.full(len(places[best]), window),
                                  ids[places[best]], values[best]))
    own, window, ids, scores = (np.concatenate(part) for part in zip(*found))
    return pa.table({"id": own, "window": window.astype(np.int32), "found": ids, "score": scores})


def hard_negatives(rows: DataFrame, anchors: Column, key: str = "vec_id", vector: str = "embedding",
                   label: Column | str = "label", positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least_percent: int = LEAST_PERCENT) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    The anchors are the rows for whose ``id`` the condition ``anchors`` holds.
    An anchor's positives are the best other rows of its label; the negatives
    of a positive are the best rows of other labels that score at least
    ``least_percent`` of it and no more than it.  A score is the inner product
    in whole steps; ties go to the smaller id.  Positives with a negative score
    have no negatives.  See :func:`usable` for the rows that take part.
    """
    column = F.col(label) if isinstance(label, str) else label
    search = Search(usable(rows, key, vector, column))
    everything = F.array(F.struct(F.lit(LOWEST).alias("low"), F.lit(HIGHEST).alias("high")))
    asked = saved(search.rows.where(anchors).drop("part").withColumn("windows", everything), "anchors")
    near = saved(search.best(asked, True, positives), "positives")
    windows = F.transform(F.sort_array(F.collect_list(F.struct("rank", "low", "score"))), lambda p: F.struct(
        p["low"].alias("low"), p["score"].alias("high")))
    # Rounded up, and in two steps so that no product leaves the range.
    least = F.expr(f"score div 100 * {least_percent} + (score % 100 * {least_percent} + 99) div 100")
    limits = (near.withColumn("low", least)
              .groupBy("id").agg(windows.alias("windows")))
    below = search.best(saved(asked.drop("windows").join(limits, "id"), "windows"), False, negatives)
    named = near.select("id", (F.col("rank") - 1).alias("window"), F.col("found").alias("positive_id"),
                        F.col("score").alias("positive_score"))
    return below.join(named, ["id", "window"]).select(
        F.col("id").alias("anchor_id"), "positive_id", F.col("rank").cast("int").alias("rank"),
        F.col("found").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def embedding_hard_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard negatives for every embedding whose id is divisible by 100.

    Rows whose id is divisible by 7 count as the next of ten labels.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(read_table(spark, base_dir, "embeddings"), F.col("id") % 100 == 0, label=label)

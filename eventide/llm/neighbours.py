"""Approximate nearest neighbours by cross-polytope hashing.

A vector is turned by a fast pseudo-random rotation (sign flips between
Hadamard transforms) and hashed to the signed axis nearest to it.  Several
rotations make several tables; a query looks into the buckets of its nearest
few axes in each, and everything found is ranked by its exact inner product.
A query that meets too few vectors this way is compared with all of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tables import read_table, saved

NEIGHBOURS = 20
# 12 tables with 12 probes find over 0.95 of the true neighbours among 64-dimensional vectors.
TABLES = 12
# Axes a query looks at in each table.
PROBES = 12
ROTATION_SEED = 5
# Most vectors, and queries, that one task compares at a time; larger buckets are split.
BLOCK_ROWS = 4096


def rotated(vectors: np.ndarray, table: int) -> np.ndarray:
    """``vectors``, padded to a power of two, after the pseudo-random rotation of ``table``."""
    size = 1 << max(1, int(np.ceil(np.log2(vectors.shape[1]))))
    out = np.zeros((len(vectors), size))
    out[:, :vectors.shape[1]] = vectors
    signs = np.random.default_rng([ROTATION_SEED, table]).choice([-1.0, 1.0], (3, size))
    for flip in signs:
        out *= flip
        width = 1
        while width < size:
            pairs = out.reshape(len(out), -1, 2, width)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
            out = out.reshape(len(out), size)
            width *= 2
    return out


def nearest_axes(vectors: np.ndarray, count: int) -> np.ndarray:
    """Buckets of the ``count`` nearest signed axes of each vector in every table."""
    found = []
    for table in range(TABLES):
        turned = rotated(vectors, table)
        both = np.concatenate([turned, -turned], axis=1)
        order = np.argsort(-both, axis=1, kind="stable")[:, :count]
        found.append(order + table * both.shape[1])
    return np.concatenate(found, axis=1)


def comparable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``(id, vector)`` of the rows that can be compared with others.

    Null and zero vectors, vectors with a null or non-finite component and rows
    without a key take no part.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(key).isNotNull() & finite & F.exists(vector, lambda x: x != 0)).select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))


def common_length(rows: DataFrame) -> int:
    """The length that most vectors have; the smaller of equally common ones, and 0 without vectors."""
    found = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return found["n"] if found else 0


def one_per_id(rows: DataFrame, length: int) -> DataFrame:
    """The vectors of a ``length``; of several with the same id, the smallest."""
    return rows.where(F.size("vector") == length).groupBy("id").agg(F.min("vector").alias("vector"))


def hashed(rows: DataFrame, probes: int) -> DataFrame:
    """``rows`` of :func:`one_per_id` with the ``buckets`` they lie in or look at."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                axes = nearest_axes(matrix(part.column(1)), probes)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(list(axes.astype(np.int32)), pa.list_(pa.int32()))],
                    ["id", "vector", "buckets"])

    return rows.mapInArrow(run, "id bigint, vector array<double>, buckets array<int>")


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column of equal lengths as a two-dimensional array."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def nearest(queries: DataFrame, vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
            count: int = NEIGHBOURS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: up to ``count`` nearest ``vectors`` of each query.

    Nearest first by inner product in double precision, ties to the smaller id;
    a query never finds its own id.  Of rows that repeat an id, the one with the
    smallest vector counts, and only vectors as long as most of ``vectors`` take
    part.  A query gets fewer than ``count`` rows only if there are no more vectors.  The
    hashes follow directions, so vectors should be of similar length.  Buckets
    of any size are compared whole: large ones are split into blocks.
    """
    candidates = comparable(vectors, key, vector)
    length = common_length(candidates)
    index = saved(hashed(one_per_id(candidates, length), 1), "vectors")
    asked = saved(hashed(one_per_id(comparable(queries, key, vector), length), PROBES), "queries")
    met = saved(ranked(index.withColumn("bucket", F.explode("buckets")),
                       asked.withColumn("bucket", F.explode("buckets")), count), "neighbours")
    full = met.where(F.col("rank") == count).select(F.col("query_id").alias("id"))
    short = asked.join(full, "id", "left_anti")
    if short.isEmpty():
        return met
    everything = ranked(index.withColumn("bucket", F.lit(0)), short.withColumn("bucket", F.lit(0)), count)
    return met.join(full.withColumnRenamed("id", "query_id"), "query_id", "left_semi").unionByName(everything)


def ranked(index: DataFrame, asked: DataFrame, count: int) -> DataFrame:
    """The ``count`` nearest rows of ``index`` that share a ``bucket`` with each row of ``asked``."""
    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias(name))

    # One row per bucket, whatever the number of vectors.
    sizes = F.broadcast(blocks(index, "parts").join(blocks(asked, "query_parts"), "bucket"))

    def spread(rows: DataFrame, own: str, other: str) -> DataFrame:
        return (rows.join(sizes, "bucket")
                .withColumn(own[:-1], F.pmod(F.xxhash64("id"), F.col(own)).cast("int"))
                .withColumn(other[:-1], F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
                .select("bucket", "part", "query_part", "id", "vector"))

    block = ["bucket", "part", "query_part"]

    def compare(found: pa.Table, wanted: pa.Table) -> pa.Table:
        return best(found, wanted, count)

    pairs = (spread(index, "parts", "query_parts").groupBy(*block)
             .cogroup(spread(asked, "query_parts", "parts").groupBy(*block))
             .applyInArrow(compare, "query_id bigint, vec_id bigint, score double"))
    scored = pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return scored.select("query_id", F.expr(
        "cast(row_number() over (partition by query_id order by score desc, vec_id) as int)").alias("rank"),
        "vec_id", "score").where(F.col("rank") <= count)


def best(found: pa.Table, wanted: pa.Table, count: int) -> pa.Table:
    """The ``count`` nearest rows of ``found`` for each row of ``wanted``."""
    queries, ids, scores = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0)]
    if len(found) and len(wanted):
        order = np.argsort(found["id"].to_numpy(), kind="stable")
        own, vectors = found["id"].to_numpy()[order], matrix(found["vector"])[order].T.copy()
        asked, lines = wanted["id"].to_numpy(), matrix(wanted["vector"])
        for at in range(0, len(asked), 64):
            part = lines[at:at + 64]
            # Summed component by component, so that equal vectors get equal scores.
            near = np.zeros((len(part), len(own)))
            for k in range(len(vectors)):
                near += part[:, k, None] * vectors[k]
            near[own == asked[at:at + 64, None]] = -np.inf
            if len(own) > count:
                edge = np.partition(near, len(own) - count, axis=1)[:, len(own) - count]
            else:
                edge = np.full(len(part), -np.finfo(float).max)
            row, column = np.nonzero((near >= edge[:, None]) & (near > -np.inf))
            rank = np.lexsort((column, -near[row, column], row))
            row, column = row[rank], column[rank]
            first = np.searchsorted(row, row)
            keep = np.arange(len(row)) - first < count
            row, column = row[keep], column[keep]
            queries.append(asked[at:at + 64][row])
            ids.append(own[column])
            scores.append(near[row, column])
    return pa.table({"query_id": np.concatenate(queries), "vec_id": np.concatenate(ids),
                     "score": np.concatenate(scores)})


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every embedding whose id is divisible by 20."""
    vectors = read_table(spark, base_dir, "embeddings")
    return nearest(vectors.where(F.col("vec_id") % 20 == 0), vectors)

"""Hard negatives against a plain search over all rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventide.llm import hard_negatives as module
from eventide.llm.hard_negatives import embedding_hard_negatives, hard_negatives
from eventide.llm.hyperplane_tree import HyperplaneTree

SCHEMA = "vec_id long, embedding array<float>, label int, leaf int, window int"


def expected(rows: list[tuple], chosen) -> set[tuple]:
    """The result for ``(id, vector, label)`` rows, by comparing everything with everything."""
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    vectors = np.floor(np.array([r[1] for r in rows], dtype=np.float32).astype(float) * 256).astype(np.int64)
    found = set()
    for anchor in np.flatnonzero([chosen(i) for i in ids]):
        scores = vectors @ vectors[anchor]
        order = [k for k in np.lexsort((ids, -scores)) if k != anchor]
        for positive in [k for k in order if labels[k] == labels[anchor]][:5]:
            top = scores[positive]
            fits = [k for k in order if labels[k] != labels[anchor] and 80 * top <= 100 * scores[k] <= 100 * top]
            found |= {(ids[anchor], ids[positive], n, ids[k], top, scores[k]) for n, k in enumerate(fits[:5], 1)}
    return found


def clustered(count: int, labels: int, size: int = 12) -> list[tuple]:
    rng = np.random.default_rng(count)
    centres = rng.standard_normal((8, size))
    rows = centres[rng.integers(0, 8, count)] + 0.3 * rng.standard_normal((count, size))
    rows *= rng.uniform(0.5, 1.5, (count, 1)) / np.linalg.norm(rows, axis=1, keepdims=True)
    rows[::5] = np.round(rows[::5], 1)
    rows[: count // 4] = rows[0]
    return [(k, v.tolist(), int(rng.integers(0, labels))) for k, v in enumerate(rows)]


@pytest.mark.parametrize("labels", [2, 40])
def test_equals_a_full_search(spark, monkeypatch, labels):
    for name, value in (("LEAF_ROWS", 20), ("PART_ROWS", 30), ("BATCH_ANCHORS", 40)):
        monkeypatch.setattr(module, name, value)
    rows = clustered(900, labels)
    frame = spark.createDataFrame([(*row, 0, 0) for row in rows], SCHEMA).repartition(3)
    found = hard_negatives(frame, F.col("id") % 9 == 0).collect()
    assert {tuple(r) for r in found} == expected(rows, lambda i: i % 9 == 0) and len(found) == len(set(found))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_equals_a_full_search_on_stored_embeddings(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    stored = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    rows = [(r.vec_id, r.embedding, (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label) for r in stored]
    found = {tuple(r) for r in embedding_hard_negatives(spark, folder).collect()}
    assert found == expected(rows, lambda i: i % 100 == 0)


def test_the_tree_leaves_out_only_what_no_window_reaches():
    vectors = np.array([v for _, v, _ in clustered(2000, 2, 4)]) * 256 // 1
    tree = HyperplaneTree(vectors[:600], 20)
    tree.learn(tree.ranges(vectors))
    leaves = tree.leaf_of(vectors)
    scores = vectors[:100] @ vectors.T
    top = scores.max(axis=1, keepdims=True).astype(np.int64)
    query, leaf = tree.reached(vectors[:100], top * 95 // 100, top)
    pairs = set(zip(query.tolist(), leaf.tolist()))
    assert len(pairs) == len(query) < 100 * tree.leaves * 0.5
    inside = (scores >= top * 95 // 100) & (scores <= top)
    assert {(a, leaves[b]) for a, b in np.argwhere(inside).tolist()} <= pairs


def test_odd_rows(spark):
    good = [(0, [1.0, 0.0], 1), (1, [0.9, 0.1], 1), (1, [0.9, 0.1], 1), (2, [0.8, 0.1], 2), (3, [0.0, 0.0], 2)]
    odd = [(4, None, 1), (5, [None, 1.0], 1), (6, [float("nan"), 1.0], 1), (7, [float("inf"), 1.0], 2),
           (8, [1.0], 1), (9, [], 1), (None, [1.0, 0.0], 1), (10, [0.9, 0.0], None)]
    frame = spark.createDataFrame([(*row, 0, 0) for row in good + odd], SCHEMA)
    found = [tuple(r) for r in hard_negatives(frame, F.col("id") % 10 == 0).collect()]
    assert found == [(0, 1, 1, 2, 230 * 256, 204 * 256)]
    assert hard_negatives(frame.limit(0), F.lit(True)).count() == 0
    huge = spark.createDataFrame([(k, [1e30, 1e30], k % 2, 0, 0) for k in range(6)], SCHEMA)
    assert hard_negatives(huge, F.lit(True)).count() == 6 * 2 * 3


def test_copies_of_anchors_leave_in_bounded_batches():
    anchors = pa.RecordBatch.from_pydict({"id": list(range(256))})
    number, block = np.divmod(np.arange(256 * 300), 300)
    found = list(module.copied(anchors, number, block, block % 2))
    assert max(batch.num_rows for batch in found) <= module.COPIES
    assert [tuple(row.values()) for batch in found for row in batch.to_pylist()] == [
        (n, b, b % 2) for n in range(256) for b in range(300)]


def test_the_number_of_blocks_follows_the_rows_and_not_the_leaves():
    blocks = module.blocks_of({leaf: 500 for leaf in range(2000)} | {2000: 250_000}, 100_000)
    assert {block for block, _ in blocks.values()} == set(range(11)) and blocks[2000] == (10, 3)
    assert all(parts == 1 for leaf, (_, parts) in blocks.items() if leaf < 2000)

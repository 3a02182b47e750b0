"""Nearest neighbours: exact scores, recall, ties and odd vectors."""

from __future__ import annotations

import numpy as np
import pytest

from eventide.llm import neighbours
from eventide.llm.neighbours import embedding_neighbours, nearest

SCHEMA = "vec_id long, embedding array<float>, vector int, id int, bucket int"


def frame(spark, rows):
    return spark.createDataFrame([(key, vector, 0, 0, 0) for key, vector in rows], SCHEMA)


def test_recall_and_exact_scores(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 50)
    rng = np.random.default_rng(1)
    data = rng.standard_normal((3000, 32)).astype(np.float32)
    data /= np.linalg.norm(data, axis=1, keepdims=True)
    vectors = frame(spark, [(k, v.tolist()) for k, v in enumerate(data)])
    found = nearest(vectors.where("vec_id % 100 = 0"), vectors).toPandas()
    scores = data.astype(float) @ data.astype(float).T
    np.fill_diagonal(scores, -2)
    hits = 0
    for query, part in found.groupby("query_id"):
        part = part.sort_values("rank")
        assert part["rank"].tolist() == list(range(1, 21))
        assert part["score"].is_monotonic_decreasing
        np.testing.assert_allclose(part["score"], scores[query, part["vec_id"]], rtol=0, atol=1e-12)
        hits += len(set(part["vec_id"]) & set(np.argsort(-scores[query])[:20].tolist()))
    assert hits / (30 * 20) >= 0.9


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_recall_on_stored_embeddings(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").toPandas()
    ids, data = rows["vec_id"].to_numpy(), np.stack(rows["embedding"]).astype(float)
    found = embedding_neighbours(spark, folder).toPandas().groupby("query_id")["vec_id"].agg(set)
    asked = np.flatnonzero(ids % 20 == 0)
    scores = data[asked] @ data.T
    scores[np.arange(len(asked)), asked] = -np.inf
    hits = [len(found[ids[k]] & set(ids[np.argsort(-line)[:20]])) for k, line in zip(asked, scores)]
    assert np.mean(hits) / 20 >= 0.9


@pytest.mark.parametrize("block_rows", [6, 4096])
def test_every_query_gets_all_there_is(spark, monkeypatch, block_rows):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(3)
    few = frame(spark, [(k, v.tolist()) for k, v in enumerate(rng.standard_normal((15, 64)))])
    assert nearest(few, few).count() == 15 * 14
    # A dense cluster, and one query that points away from it.
    cluster = np.eye(64)[0] + 0.01 * rng.standard_normal((60, 64))
    rows = frame(spark, [(k, v.tolist()) for k, v in enumerate([-cluster[0], *cluster])])
    found = nearest(rows.where("vec_id < 3"), rows).toPandas()
    assert found.groupby("query_id")["rank"].agg(sorted).tolist() == [list(range(1, 21))] * 3


@pytest.mark.parametrize("block_rows", [7, 4096])
def test_ties_go_to_the_smaller_id(spark, monkeypatch, block_rows):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", block_rows)
    vectors = frame(spark, [(k, [0.6, 0.8, 0.0]) for k in range(100, 0, -1)])
    found = nearest(vectors.where("vec_id in (3, 50)"), vectors, count=5).orderBy("query_id", "rank").collect()
    assert [r.vec_id for r in found] == [1, 2, 4, 5, 6, 1, 2, 3, 4, 5]


def test_odd_vectors_take_no_part(spark):
    good = [(1, [1.0, 0.0]), (2, [0.9, 0.1]), (2, [0.9, 0.1]), (3, [0.8, 0.1])]
    odd = [(4, None), (5, [0.0, 0.0]), (6, [None, 1.0]), (7, [float("nan"), 1.0]), (8, [float("inf"), 1.0]),
           (9, [1.0]), (10, []), (None, [1.0, 0.0])]
    vectors = frame(spark, good + odd)
    found = nearest(vectors, vectors).collect()
    assert {(r.query_id, r.vec_id) for r in found} == {(a, b) for a in (1, 2, 3) for b in (1, 2, 3) if a != b}
    empty = frame(spark, [])
    assert nearest(empty, empty).count() == 0


def test_queries_follow_the_length_of_the_vectors(spark):
    vectors = frame(spark, [(k, [1.0, k / 10]) for k in range(1, 6)])
    queries = frame(spark, [(7, [1.0, 0.0, 0.0]), (8, [1.0, 0.0, 0.5]), (9, [1.0, 0.0])])
    assert {r.query_id for r in nearest(queries, vectors).collect()} == {9}


def test_the_smallest_vector_of_an_id_counts(spark):
    vectors = frame(spark, [(1, [1.0, 0.0]), (2, [0.9, 0.0]), (2, [0.3, 0.5]), (2, [0.3, 0.6])]).repartition(3)
    found = nearest(vectors, vectors).where("query_id = 1").collect()
    assert [(r.vec_id, r.score) for r in found] == [(2, pytest.approx(0.3))]

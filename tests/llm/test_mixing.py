"""Mixing made-up sources: shares, permutations, texts and odd rows."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from eventide.llm.mixing import balanced, document_mixture, mixed_texts, mixture, targets

SCHEMA = "doc_id long, text string, source string, size int, row int, shard int"


def frame(spark, rows):
    return spark.createDataFrame([(key, text, source, 0, 0, 0) for key, text, source in rows], SCHEMA).repartition(3)


def test_targets_share_the_excess_of_small_sources():
    np.testing.assert_allclose(targets(np.array([100, 100, 100]), np.array([1, 2, 3])), [50, 100, 150])
    # The last source stops at 3 * 10, and what it leaves goes to the others by weight.
    np.testing.assert_allclose(targets(np.array([300, 290, 10]), np.array([1, 2, 3])), [190, 380, 30])
    np.testing.assert_allclose(targets(np.array([0, 5]), np.array([1, 2])), [0, 5])
    assert targets(np.array([0, 0]), np.array([1, 2])).tolist() == [0, 0]
    assert targets(np.array([]), np.array([])).tolist() == []


def test_slots_drawn_too_often_fill_what_is_missing():
    slots, draws = np.array([3, 5, 0, 4]), np.array([6, 2, 1, 3])
    sources = np.repeat(np.arange(4), draws)
    numbers = np.concatenate([np.arange(n) for n in draws])
    source, number = balanced(sources, numbers, draws, slots)
    assert sorted(zip(source.tolist(), number.tolist())) == [(s, n) for s in range(4) for n in range(slots[s])]


@pytest.fixture(scope="module")
def mixed(spark):
    rng = np.random.default_rng(4)
    rows = [(k, " ".join(f"w{k}_{n}" for n in range(int(rng.integers(0, 400)))), [None, "a", "b", "é"][min(k % 7, 3)])
            for k in range(300)]
    docs = frame(spark, rows)
    options = {"block_words": 16, "shard_blocks": 100}
    return rows, docs, mixture(docs, **options), mixture(docs.repartition(7), **options)


def test_sources_meet_their_targets_and_no_word_repeats_too_often(mixed):
    rows, docs, found, _ = mixed
    sizes, taken = Counter(), Counter()
    words = {key: len(text.split()) for key, text, _ in rows}
    names = {key: source for key, _, source in rows}
    for key, size in words.items():
        sizes[names[key]] += size
    used = found.spans.groupBy("doc_id").agg({"words": "sum"}).collect()
    for key, count in used:
        taken[names[key]] += count
        assert count <= 3 * words[key]
    order = ["a", "b", "é", None]
    wanted = targets(np.array([sizes[name] for name in order]), np.array([1, 2, 3, 1]))
    assert all(abs(taken[name] - target) <= 16 for name, target in zip(order, wanted))
    assert {(r.doc_id, r["size"]) for r in found.documents.collect()} == set(words.items())


def test_texts_of_the_slots_are_the_planned_words(mixed):
    rows, docs, found, _ = mixed
    texts = {(r.shard, r.slot): r.text.split() for r in mixed_texts(docs, found.spans).collect()}
    for shard in {shard for shard, _ in texts}:
        slots = sorted(slot for s, slot in texts if s == shard)
        assert slots == list(range(len(slots))) and len(slots) <= 100
    assert max(map(len, texts.values())) == 16
    used = Counter(word for words in texts.values() for word in words)
    assert set(used) <= {w for _, text, _ in rows for w in text.split()} and max(used.values()) <= 3
    # Within a source, every word is taken the same number of times or once more.
    for name in ("a", "b", "é", None):
        times = {used[w] for _, text, source in rows if source == name for w in text.split()}
        assert max(times) - min(times) <= 1


def test_the_mix_does_not_depend_on_the_partitions(mixed):
    _, _, first, second = mixed
    columns = ["shard", "slot", "at", "doc_id", "first", "words"]
    assert sorted(first.spans.select(columns).collect()) == sorted(second.spans.select(columns).collect())


def test_odd_rows(spark, tmp_path, odd_rows):
    rows = [(key, text, ["a", None, "b"][n % 3]) for n, (key, text) in enumerate(odd_rows)]
    for name, part in (("odd", rows), ("blank", [(1, None, "a"), (2, " ", None)]), ("none", [])):
        frame(spark, part).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        found = document_mixture(spark, f"{tmp_path}/{name}").collect()
        assert len(found) == len(part)
        assert all(0 <= r.taken <= 3 * r["size"] for r in found)
        assert sorted(r["size"] for r in found) == sorted(len((text or "").encode().split()) for _, text, _ in part)

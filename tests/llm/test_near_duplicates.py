"""SimHash fingerprints, ball hashing and components against brute force."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.llm.near_duplicates import close_pairs, near_duplicate_groups, one_per_group, simhash


def slow_simhash(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def slow_groups(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in combinations(nodes, 2):
            low = min(root[a], root[b])
            if linked(a, b) and (root[a], root[b]) != (low, low):
                root[a] = root[b] = low
                changed = True
    return root


def test_fingerprints_equal_the_definition(prose):
    for text in ["", " ", "One", "one two", "A b C", prose(300, 3), "é É x\x0by\x1cz " * 5, "same " * 50]:
        assert simhash(text.encode()) == slow_simhash(text)


def test_spark_hash_agrees(spark):
    row = spark.sql("select xxhash64('one two three') as h").first()
    assert simhash(b"One two THREE") == row.h


@pytest.mark.parametrize("distance", [0, 2, 4])
def test_close_pairs_connect_what_brute_force_connects(spark, distance):
    rng = random.Random(distance)
    points = {rng.getrandbits(64) for _ in range(12)}
    for point in list(points):
        for _ in range(5):
            point ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4)))
            points.add(point)
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in points)
    want = slow_groups(signed, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= distance)
    found = connected_components(close_pairs(spark.createDataFrame([(p,) for p in signed], "fp long"), distance))
    got = {p: p for p in signed} | {r.node: r.root for r in found.collect()}
    assert got == want


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(300)] + [(1000, 1000 + k) for k in range(1, 200)] + [(5000, 5000)]
    random.Random(1).shuffle(edges)
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert roots == {k: 0 for k in range(301)} | {1000 + k: 1000 for k in range(200)}


def test_odd_rows(documents, odd_rows):
    found = near_duplicate_groups(documents(odd_rows)).collect()
    assert len(found) == len(odd_rows)
    empty = {r.doc_id: r.component_id for r in found if r.fingerprint == "0" * 16}
    assert empty == {2: 2, 3: 2, 4: 2}
    assert {r.component_id for r in found if r.doc_id is None} == {1}


def test_one_document_of_each_group_stays(documents, odd_rows, prose):
    copies = [(100 + k, prose(80, 9)) for k in range(40)]
    docs = documents(odd_rows + copies)
    kept = one_per_group(docs)
    assert kept.columns == docs.columns
    # Two different texts share the id 1; the row without an id is a copy of the first.
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == [1, 1, 2, 5, 6, 7, 8, 100]
    assert kept.where(F.col("doc_id").isNull()).count() == 0


def test_rows_without_an_id_are_judged_like_others(documents, prose):
    texts = [prose(80, 70 + k) for k in range(3)]
    rows = [(None, texts[0]), (None, texts[0]), (None, texts[1]), (4, texts[1]), (5, texts[2]), (5, texts[2])]
    kept = one_per_group(documents(rows)).collect()
    assert {(r.doc_id, r.text) for r in kept} == {(None, texts[0]), (4, texts[1]), (5, texts[2])} and len(kept) == 3


def test_empty_table(documents):
    assert near_duplicate_groups(documents([])).count() == 0
    assert one_per_group(documents([])).count() == 0

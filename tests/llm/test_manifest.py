"""Merkle manifests against a plain recomputation of the same trees."""

from __future__ import annotations

from hashlib import sha256
from zlib import crc32

import pytest

from eventide.llm import manifest
from eventide.llm.manifest import Appender, digest_of, document_manifest, folded


def hashed(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row: dict) -> str:
    texts = [None if row[c] is None else str(row[c]) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    return hashed(*("-" if t is None else f"{len(t.encode())}:{t}" for t in texts))


def levels(nodes: list[str]) -> list[list[str]]:
    """All levels of a tree, lowest first."""
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([hashed(*found[-1][k:k + 2]) for k in range(0, len(found[-1]), 2)])
    return found


def way_up(tree: list[list[str]], place: int) -> list[tuple[str, bool]]:
    """Siblings and whether they stand on the left; an empty text where there is none."""
    return [(level[(place >> k) ^ 1] if (place >> k) ^ 1 < len(level) else "", bool(place >> k & 1))
            for k, level in enumerate(tree[:-1])]


def expected(rows: list[dict]) -> dict:
    parts = {}
    for row in sorted(rows, key=lambda r: r["doc_id"]):
        parts.setdefault(row["lang"], []).append(row)
    names = sorted(parts, key=lambda n: (n is not None, (n or "").encode()))
    trees = {name: levels([leaf(r) for r in parts[name]]) for name in names}
    top = levels([trees[name][-1][0] for name in names])
    found = {}
    for number, name in enumerate(names):
        for place, row in enumerate(parts[name]):
            steps = way_up(trees[name], place) + way_up(top, number)
            changed = dict(row)
            if crc32(str(row["doc_id"]).encode()) % 7 == 0 and row["n_chars"] is not None:
                changed["n_chars"] += 1
            root = leaf(changed)
            for sibling, left in steps:
                root = hashed(sibling, root) if left else hashed(root, sibling)
            found[row["doc_id"]] = (leaf(row), trees[name][-1][0], top[-1][0], hashed(*(s for s, _ in steps)),
                                    root, root == top[-1][0])
    return found


@pytest.mark.parametrize("count", [1, 2, 3, 4, 5, 7, 8, 11, 64, 100])
def test_witnesses_grow_with_the_tree(count):
    nodes = [digest_of(bytes([k])) for k in range(count)]
    tree = Appender()
    for node in nodes:
        tree.append(node)
    root = tree.close()
    assert root.hex() == levels([n.hex() for n in nodes])[-1][0]
    assert {folded(n, k, count, b"".join(tree.witnesses[k])) for k, n in enumerate(nodes)} == {root}


@pytest.mark.parametrize("block_levels", [1, 2, 10])
def test_all_columns_match_a_plain_recomputation(spark, tmp_path, monkeypatch, block_levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", block_levels)
    langs = [None, "", "en", "en", "en", "en", "en", "de", "é", "z"]
    rows = [{"doc_id": k * 3, "text": None if k % 11 == 0 else "wörd " * (k % 5), "lang": langs[k % 10] if k < 60 else "en",
             "source": None if k % 4 == 0 else "web", "n_chars": None if k % 9 == 0 else k, "position": 1, "tree": 2}
            for k in range(97)]
    (spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, position int, tree int")
     .repartition(5).write.parquet(f"{tmp_path}/documents.parquet"))
    found = {r[0]: tuple(r[1:]) for r in document_manifest(spark, str(tmp_path)).collect()}
    assert found == expected(rows)
    assert {r[-1] for r in found.values()} == {True, False}


def test_repeated_rows_missing_ids_and_no_rows(spark, documents, odd_rows, tmp_path):
    for name, rows in (("odd", [*odd_rows, odd_rows[0]]), ("none", [])):
        documents(rows).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        found = document_manifest(spark, f"{tmp_path}/{name}").collect()
        assert len(found) == len(rows) and len({r.root for r in found}) == (1 if rows else 0)
        assert all(r.verified == (r.folded_root == r.root) for r in found)

"""Repeated passages in made-up documents."""

from __future__ import annotations

import numpy as np

from eventide.llm.passages import chunks, repeated_passages, without_repeats


def test_chunks_cover_all_words_and_resist_insertions(prose):
    text = prose(2000, 1)
    found, = chunks(text.encode())
    assert [c["first"] for c in found] == np.cumsum([0, *(c["words"] for c in found)])[:-1].tolist()
    assert sum(c["words"] for c in found) == 2000
    moved, = chunks(("inserted words " + text.replace(" ", "\n", 700)).encode())
    shared = {c["digest"] for c in found} & {c["digest"] for c in moved}
    assert len(shared) >= len(found) - 3


def test_long_shared_passages_are_cut_and_short_ones_left(documents, prose):
    rows = []
    for k in range(40):
        passage = prose(60, 500 + k)
        rows += [(k, f"{prose(90, k)} {passage} {prose(90, 100 + k)}"),
                 (1000 + k, f"{prose(70, 200 + k)}\n{passage}\n{prose(70, 300 + k)}"),
                 (2000 + k, f"{prose(80, 600 + k)} {' '.join(passage.split()[20:40])} {prose(80, 700 + k)}")]
    docs = documents(rows)
    found = repeated_passages(docs).collect()
    assert {(r.doc_id, r.holder) for r in found} == {(1000 + k, k) for k in range(40)}
    assert all(r.first >= 70 and r["last"] <= 130 for r in found)
    before, after = dict(rows), {r.doc_id: r.text for r in without_repeats(docs).collect()}
    for key, text in after.items():
        if key < 1000 or key >= 2000:
            assert text == before[key]
        else:
            assert text.startswith(prose(70, key - 800)) and text.endswith(prose(70, key - 700))
            assert len(text.split()) < 175


def test_only_passages_of_over_50_words_in_one_document_count(documents, prose):
    rows = []
    for k in range(30):
        parts = [prose(30, 5000 + 10 * k + n) for n in range(4)]
        for words in (50, 51):
            shared = prose(words, 9000 + 100 * k + words)
            rows += [(10 * k + words - 50, f"{prose(40, 100 + k + words)} a {shared} b {prose(40, 300 + k + words)}"),
                     (1000 * (words - 49) + k, f"{prose(40, 500 + k + words)} c {shared} d {prose(40, 700 + k + words)}")]
        # Four short parts from four documents, then the whole of them twice.
        rows += [(10_000 + 10 * k + n, f"{prose(40, 20_000 + 10 * k + n)} {part}") for n, part in enumerate(parts)]
        rows += [(20_000 + k, " ".join([prose(40, 30_000 + k), *parts])),
                 (30_000 + k, " ".join([*parts, prose(40, 40_000 + k)]))]
    found = {(r.doc_id, r.holder, r.first, r["last"]) for r in repeated_passages(documents(rows)).collect()}
    assert found == ({(2000 + k, 10 * k + 1, 41, 92) for k in range(30)}
                     | {(30_000 + k, 20_000 + k, 0, 120) for k in range(30)})


def all_passages(rows: list[tuple], size: int) -> set[tuple]:
    """The result by comparing every window of every document."""
    windows = {(key, text): [tuple(text.split()[k:k + size]) for k in range(len(text.split()) - size + 1)]
               for key, text in rows}
    holders = {}
    for (key, _), own in windows.items():
        for window in own:
            holders[window] = min(key, holders.get(window, key))
    found = set()
    for (key, _), own in windows.items():
        first = 0
        for at in range(1, len(own) + 1):
            if at == len(own) or holders[own[at]] != holders[own[first]]:
                if holders[own[first]] < key:
                    found.add((key, holders[own[first]], first, at - 1 + size))
                first = at
    return found


def test_equals_a_search_over_all_windows(documents, prose):
    rng = np.random.default_rng(8)
    parts = [prose(int(rng.integers(20, 120)), 50_000 + k) for k in range(40)]
    rows = []
    for key in rng.permutation(300).tolist():
        own = prose(int(rng.integers(0, 60)), 60_000 + key)
        rows.append((key, " ".join([own, *(parts[k] for k in rng.integers(0, 40, int(rng.integers(0, 4))))])))
    # Copies of whole texts, some of which also hold passages of earlier documents.
    rows += [(1000 + k, rows[k % 100][1]) for k in rng.permutation(150).tolist()]
    found = [(r.doc_id, r.holder, r.first, r["last"]) for r in repeated_passages(documents(rows)).collect()]
    assert len(found) == len(set(found)) > 300
    assert set(found) == all_passages(rows, 51)


def test_odd_rows(documents, odd_rows, prose):
    docs = documents([*odd_rows, (50, prose(120, 1)), (51, "x " * 30_000)])
    found = without_repeats(docs)
    assert found.columns == docs.columns and found.count() == len(odd_rows) + 2
    texts = [(r.doc_id, r.text) for r in found.collect()]
    assert sorted(map(str, texts)) == sorted(map(str, [*odd_rows, (50, ""), (51, "")]))
    assert repeated_passages(documents([])).count() == without_repeats(documents([])).count() == 0

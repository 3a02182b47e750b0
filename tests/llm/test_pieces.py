"""Piece encoding against a full search, and exact round trips."""

from __future__ import annotations

import random

import pytest

from eventide.llm.pieces import LITERAL, SPACE, decoded, encoded, model_path, piece_coder, round_trips


@pytest.fixture(scope="module")
def coder():
    return piece_coder(model_path())


def best_score(coder, text):
    best = [0]
    for end in range(1, len(text) + 1):
        options = [best[end - 1] + coder.fallback]
        options += [best[at] + coder.scores[text[at:end]][0] for at in range(max(0, end - coder.longest), end)
                    if text[at:end] in coder.scores]
        best.append(max(options))
    return best[-1]


def test_streamed_ids_have_the_best_score(coder):
    rng = random.Random(3)
    score = {i: s for s, i in coder.scores.values()}
    for _ in range(100):
        text = SPACE + "".join(rng.choices(["the", "r", "ion", " ", "  ", "é", "日", "\n", SPACE], k=rng.randint(0, 150)))
        marked = SPACE + text[1:].replace(SPACE, LITERAL).replace(" ", SPACE)
        ids = list(coder.search(marked))
        unknown = sum(c not in coder.scores for c in marked)
        assert sum(score.get(i, 0) for i in ids) + unknown * coder.fallback == best_score(coder, marked)
        if len(text) > 1:
            assert coder.encode(text[1:]).tolist() == ids


def test_search_keeps_a_bounded_window(coder):
    """Ids come out while the text still runs on."""
    taken = 0

    def endless():
        nonlocal taken
        while True:
            for character in "internationalisation":
                taken += 1
                yield character

    ids = coder.search(endless())
    for _ in range(50):
        next(ids)
    assert taken < 2000


def test_round_trip_of_odd_rows(documents, odd_rows):
    rows = [(k, text) for k, (_, text) in enumerate([*odd_rows, (0, "  two  spaces "), (0, f"a{SPACE}b\tc\r\n")])]
    found = {r.doc_id: r.text for r in decoded(encoded(documents(rows))).collect()}
    assert found == {key: text or "" for key, text in rows}
    assert encoded(documents([])).count() == 0
    checked = round_trips(documents([*rows, rows[0]])).collect()
    assert len(checked) == len(rows) + 1 and all(r.exact for r in checked)
    assert round_trips(documents([])).count() == 0

"""Language identification on made-up languages."""

from __future__ import annotations

import pytest

from eventide.llm.language import identified, known_language, learn_languages, least_score

SYLLABLES = {"en": "the an er on ing re at en nd ou", "fr": "eau oui é les que ment ou aux tre ç",
             "ru": "про ста ни ко ра то ль ен ов ый"}


@pytest.fixture(scope="module")
def labelled(documents, prose):
    frames = [documents([(1000 * n + k, prose(60, 1000 * n + k, parts)) for k in range(60)], name)
              for n, (name, parts) in enumerate(SYLLABLES.items(), 1)]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def test_held_out_documents_are_recognised(labelled, documents, prose):
    filters = learn_languages(labelled)
    fresh = [(10_000 * n + k, prose(40, 77_000 + 100 * n + k, parts))
             for n, parts in enumerate(SYLLABLES.values()) for k in range(20)]
    found = identified(documents(fresh, None), filters).collect()
    assert all(r.lang_pred == list(SYLLABLES)[r.doc_id // 10_000] and 0.5 < r.score <= 1 for r in found)


def test_many_languages_use_wider_masks(documents, prose):
    names = [f"l{n}" for n in range(12)]
    frame = None
    for n, name in enumerate(names):
        syllables = " ".join(chr(0x4E00 + 40 * n + k) for k in range(10))
        rows = documents([(100 * n + k, prose(50, k, syllables)) for k in range(5)], name)
        frame = rows if frame is None else frame.unionByName(rows)
    found = identified(frame, learn_languages(frame), keep=("doc_id", "lang")).collect()
    assert all(r.lang == r.lang_pred for r in found)


def test_any_number_of_languages(spark, prose):
    # 150 labels, each with a script range of its own.
    rows = [(3 * n + k, prose(40, 3 * n + k, " ".join(chr(0x4E00 + 12 * n + c) for c in range(12))), f"l{n}")
            for n in range(150) for k in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = identified(docs, learn_languages(docs), keep=("doc_id", "lang")).collect()
    assert len(found) == 450 and all(r.lang == r.lang_pred for r in found)
    assert known_language(docs).count() == 450


def test_odd_rows(labelled, documents, odd_rows):
    filters = learn_languages(labelled)
    found = {r.doc_id: r for r in identified(documents(odd_rows), filters).collect()}
    assert len(found) == len({key for key, _ in odd_rows})
    assert all((found[k].lang_pred, found[k].score) == ("und", 0.0) for k in (2, 3, 4, 8))
    assert found[6].lang_pred == "en"


def test_documents_in_no_language_go_and_others_stay(labelled, documents, odd_rows):
    docs = labelled.unionByName(documents(odd_rows, None))
    kept = known_language(docs)
    assert kept.columns == docs.columns
    # 5 and 7 are long but in none of the languages.
    assert {r.doc_id for r in kept.where("doc_id is null or doc_id < 1000").collect()} == {None, 1, 6}
    assert kept.where("doc_id >= 1000").count() == 180


def test_short_texts_need_less_and_no_length_is_a_switch(labelled, documents, prose):
    needed = [least_score(n) for n in range(1, 2000)]
    assert needed == sorted(needed) and needed[9] < 0 < needed[30] < needed[-1] < 0.25
    assert max(b - a for a, b in zip(needed[30:], needed[31:])) < 0.01
    foreign = "".join(chr(0x4E00 + n) for n in range(400))
    rows = [(n, foreign[:n]) for n in (5, 60, 99, 101, 400)] + [(1000 + n, prose(n, n)) for n in (1, 3, 10, 40)]
    kept = known_language(labelled.unionByName(documents(rows, None))).where("lang is null").collect()
    assert {r.doc_id for r in kept} == {5, 1001, 1003, 1010, 1040}


@pytest.mark.parametrize("count", [2, 3, 5, 9])
def test_documents_of_rare_languages_stay(labelled, documents, count):
    # Texts of one language that have hardly an n-gram in common.
    rare = [(k, " ".join(chr(0x4E00 + 300 * k + n) * 3 for n in range(120))) for k in range(count)]
    kept = known_language(labelled.unionByName(documents(rare, "zh")))
    assert {r.doc_id for r in kept.where("doc_id < 1000").collect()} == set(range(count))
    assert kept.where("doc_id >= 1000").count() == 180


def test_nothing_to_learn_from(documents, odd_rows):
    for rows, lang in ((odd_rows, None), ([], "en")):
        docs = documents(rows, lang)
        assert {r.lang_pred for r in identified(docs, learn_languages(docs)).collect()} <= {"und"}
        assert known_language(docs).count() == len(rows)

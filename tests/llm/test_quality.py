"""Quality measures against slow versions, and cutoffs that adapt to their group."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from eventide.llm.quality import adaptive_quality, measure, repeated_words


def slow_repeats(words, window=8):
    runs = [tuple(words[k:k + window]) for k in range(len(words) - window + 1)]
    return len({k + j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(window)})


def test_repeated_words_equal_the_definition():
    rng = random.Random(4)
    for size in (0, 7, 8, 9, 40, 120):
        for letters in (b"a", b"ab", b"abcdefghijkl"):
            words = [bytes([rng.choice(letters)]) for _ in range(size)]
            assert repeated_words(words) == slow_repeats(words)
            assert repeated_words(words + words) == slow_repeats(words + words)


def test_measures_of_a_small_text():
    text = "Héllo <b> wörld\n\nsame line\nsame line\n \n \nsame line\x1c"
    found = dict(zip(("words", "chars", "symbols", "dup_lines", "repeats"), measure(text.encode())))
    assert found == {"words": 9, "chars": 13 + 8 * 3 + 1, "symbols": 2, "dup_lines": 1, "repeats": 0}


def test_cutoffs_follow_the_group(documents, prose):
    plain = [(k, prose(60, k)) for k in range(300)]
    tags = [(1000 + k, " ".join(w + "<br>" * (i % 3 == 0) for i, w in enumerate(prose(60, k).split())))
            for k in range(300)]
    mixed = documents(plain + tags[:3], "en").unionByName(documents(tags[3:], "xx"))
    kept = {r.doc_id: r.kept for r in adaptive_quality(mixed).collect()}
    assert all(kept[k] for k in range(300))
    assert not any(kept[1000 + k] for k in range(3))
    assert all(kept[1000 + k] for k in range(3, 300))


def test_one_more_document_never_flips_a_source(spark, documents, prose):
    plain = documents([(k, prose(60, k)) for k in range(600)]).withColumn("source", F.lit("prose"))
    # Every document of the other source has capitals, some more than others.
    texts = [" ".join(w.capitalize() if n % 10 < k % 10 else w for n, w in enumerate(prose(60, k).split()))
             for k in range(400)]
    kept = []
    for count in (100, 101, 199, 200, 400):
        other = documents([(1000 + k, text) for k, text in enumerate(texts[:count])]).withColumn("source", F.lit("titles"))
        found = adaptive_quality(plain.unionByName(other)).where("doc_id >= 1000 and kept").count()
        kept.append(found / count)
    assert abs(kept[0] - kept[1]) < 0.05 and abs(kept[2] - kept[3]) < 0.05 and kept == sorted(kept)


def test_odd_rows(documents, odd_rows):
    found = adaptive_quality(documents(odd_rows, None)).collect()
    assert len(found) == len(odd_rows)
    by_id = {r.doc_id: r for r in found}
    for key in (2, 3, 4):
        assert (by_id[key].n_words, by_id[key].word_chars, by_id[key].base_failed, by_id[key].kept) == (0, 0, True, False)
    assert by_id[5].n_repeat_words == 30_000 and by_id[5].base_failed
    assert by_id[6].n_words == 40_000
    assert adaptive_quality(documents([])).count() == 0

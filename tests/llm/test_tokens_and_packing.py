"""Word pieces against the tokenizer library, the Hilbert curve, packing and training order."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import tokens
from eventide.llm.hilbert import hilbert_keys
from eventide.llm.packing import pack_documents
from eventide.llm.tokens import WordTokenizer, vocabulary_path
from eventide.llm.training_order import END_OF_TEXT, permuted, read_shards, sequences, write_in_order


@pytest.fixture(scope="module")
def tokenizer():
    return WordTokenizer(vocabulary_path())


def own_ids(tokenizer, text):
    return tokenizer.own.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("text", [
    "", " \n", "It's we'll 'song ''s \"'s 'r don't. '", "ÉCOLE İstanbul ΑΣ ß ǅ Å é ́x", "12a ²½Ⅷ a_b ###",
    "a<|endoftext|>b", "a\x01b \x00 \x1c \x85 ﻿​", "日本語 ｱｲ １２ 　 🙂", "a" * 500, "Ᲊ Ɤ"])
def test_ids_equal_the_tokenizers(tokenizer, text):
    assert tokenizer.encode(text.encode()).tolist() == own_ids(tokenizer, text)


def test_long_texts_are_cut_at_white_space(tokenizer, prose, monkeypatch):
    text = prose(3000, 5)
    whole = own_ids(tokenizer, text)
    monkeypatch.setattr(tokens.blocks, "__defaults__", (1000,))
    assert tokenizer.encode(text.encode()).tolist() == whole


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3), (4, 2), (3, 1)])
def test_hilbert_curve_visits_neighbouring_cells(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    path = cells[np.argsort(keys)]
    assert sorted(keys.tolist()) == list(range(len(cells)))
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_pieces_restore_every_document(documents, odd_rows, tokenizer):
    pieces = [r.asDict() for r in pack_documents(documents(odd_rows), length=128).collect()]
    whole = {}
    for piece in sorted(pieces, key=lambda p: p["start"]):
        ids = np.frombuffer(piece["ids"], "<u4").tolist()
        assert len(ids) == piece["length"]
        if piece["doc_id"] not in (1, None):
            assert piece["start"] == len(whole.setdefault(piece["doc_id"], []))
            whole[piece["doc_id"]] += ids
    texts = {key: text for key, text in odd_rows if key not in (1, None)}
    assert whole == {key: [*own_ids(tokenizer, text or ""), 1] for key, text in texts.items()}
    places = {}
    for piece in pieces:
        places.setdefault(piece["sequence_id"], []).append((piece["offset"], piece["length"]))
    for found in places.values():
        at = 0
        for offset, length in sorted(found):
            assert offset == at
            at += length
        assert at <= 128
    assert pack_documents(documents([])).count() == 0


def test_permutation_is_one_to_one_and_keyed():
    for size in (1, 2, 3, 5, 64, 1000, 4097):
        assert sorted(permuted(np.arange(size), size).tolist()) == list(range(size))
    assert permuted(np.arange(1000), 1000, 1).tolist() != permuted(np.arange(1000), 1000, 2).tolist()


def test_shards_hold_every_sequence_once_and_can_be_resumed(spark, documents, odd_rows):
    from eventide.session import new_run_dir

    rows = sequences(documents(odd_rows), length=256).cache()
    path = new_run_dir(spark, "shards")
    total = write_in_order(rows, path, shard_sequences=100)
    found = read_shards(spark, path, 256, 100)
    assert sorted(r.place for r in found.collect()) == list(range(total))
    written = sorted(rows.collect(), key=lambda r: (r.task, r.number))
    in_order = {place: (r.used, bytes(r.tokens)) for place, r in zip(permuted(np.arange(total), total).tolist(), written)}
    assert {r.place: (r.used, bytes(r.tokens)) for r in found.collect()} == in_order
    assert any(r.used < 256 for r in written) and all(
        set(np.frombuffer(r.tokens, "<u2")[r.used:].tolist()) <= {END_OF_TEXT} for r in written)
    none = new_run_dir(spark, "shards")
    assert write_in_order(sequences(documents([])), none) == 0 == read_shards(spark, none).count()
    assert read_shards(spark, path, 256, 100, start=150).agg(F.min("place"), F.count("*")).first() == (150, total - 150)

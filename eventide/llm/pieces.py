"""Encoding texts with a SentencePiece vocabulary, in memory that does not grow with the text.

The ids of a text are its most probable split into pieces.  The search keeps
only the positions that a next piece could still reach back to; as soon as all
paths from there lead through one boundary, the ids before it are final.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from eventide.llm.tables import read_table

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
# Stands for a space mark that the text itself contains; never a character of a text.
LITERAL = "﷐"
# Added to the lowest score for a character that no piece holds.
UNKNOWN = -10
# Scores are whole numbers of this fraction, so that sums are exact and ties fall alike everywhere.
SCALE = 1 << 20
# No piece spans the space before a word, so words are searched one by one and
# short ones remembered: so many per task, at about 250 bytes each.
WORDS = re.compile(f"{SPACE}+[^{SPACE}]*")
MAX_KNOWN = 500_000
MAX_KNOWN_LENGTH = 48
# Characters between two looks for a common boundary.
COMMIT_EVERY = 64


def model_path(folder: str | None = None) -> str:
    """The model file in ``folder`` (default: the folder TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL)


class PieceCoder:
    """Encodes and decodes with the pieces of a SentencePiece model.

    The vocabulary lists pieces by frequency; by Zipf's law the probability of
    the piece at rank r is taken to be proportional to 1 / r.  Characters
    without a piece become one id per byte, so decoding restores every text.
    """

    def __init__(self, path: str) -> None:
        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        plain = [i for i in range(size)
                 if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))]
        ranked = sorted(plain, key=lambda i: -model.get_score(i))
        self.scores = {model.id_to_piece(i): (round(-log(rank + 1) * SCALE), i) for rank, i in enumerate(ranked, 1)}
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.text_of = [b""] * size
        for piece, (_, i) in self.scores.items():
            self.text_of[i] = piece.replace(SPACE, " ").encode()
        for byte, i in enumerate(self.byte_ids):
            self.text_of[i] = bytes([byte])
        self.longest = max(map(len, self.scores))
        self.fallback = round((UNKNOWN - log(len(ranked) + 1)) * SCALE)
        self.by_word = not any(SPACE in piece.lstrip(SPACE) for piece in self.scores)
        # Pieces as a tree read from their last character to the first; "" holds score and id.
        self.endings: dict = {}
        for piece, entry in self.scores.items():
            node = self.endings
            for character in reversed(piece):
                node = node.setdefault(character, {})
            node[""] = entry
        self.known: dict[str, bytes] = {}

    def search(self, characters: Iterable[str]) -> Iterator[int]:
        """Ids of the best split of a stream of characters, given out as they become final."""
        # Score and last piece (start, id) of the best split up to each position of `text`,
        # which starts at the latest boundary given out.
        endings, fallback = self.endings, self.fallback
        checked, end, text, best, last = 0, 0, [], [0], [(0, -1)]
        for character in characters:
            text.append(character)
            score, start, found = best[end] + fallback, end, -1
            begin, node = end, endings.get(character)
            while node is not None:
                if "" in node:
                    value, piece = node[""]
                    value += best[begin]
                    if value > score:
                        score, start, found = value, begin, piece
                if not begin:
                    break
                begin -= 1
                node = node.get(text[begin])
            best.append(score)
            last.append((start, found))
            end += 1
            if end >= checked + COMMIT_EVERY:
                boundary = self._common(last, end)
                yield from self._path(text, last, boundary)
                text, best = text[boundary:], best[boundary:]
                last = [(0, -1)] + [(s - boundary, i) for s, i in last[boundary + 1:]]
                checked = end = len(text)
        yield from self._path(text, last, len(text))

    def _common(self, last: list[tuple[int, int]], end: int) -> int:
        """The latest boundary on every best path that a later piece can continue."""
        open_ends = set(range(max(0, end - self.longest + 1), end + 1))
        while len(open_ends) > 1:
            latest = max(open_ends)
            open_ends.remove(latest)
            open_ends.add(last[latest][0])
        return open_ends.pop()

    def _path(self, text: list[str], last: list[tuple[int, int]], end: int) -> list[int]:
        ids: list[int] = []
        while end:
            start, found = last[end]
            if found < 0:
                raw = (SPACE if text[start] == LITERAL else text[start]).encode("utf-8", "replace")
                ids += [self.byte_ids[b] for b in reversed(raw)]
            else:
                ids.append(found)
            end = start
        return ids[::-1]

    def encode(self, text: str) -> np.ndarray:
        """Ids of ``text``; a space is assumed before its first word."""
        if not text:
            return np.empty(0, "<i4")
        marked = SPACE + text.replace(SPACE, LITERAL).replace(" ", SPACE)
        if not self.by_word:
            return np.fromiter(self.search(marked), "<i4")
        parts = []
        for match in WORDS.finditer(marked):
            word = match.group()
            ids = self.known.get(word)
            if ids is None:
                ids = np.fromiter(self.search(word), "<i4").tobytes()
                if len(word) <= MAX_KNOWN_LENGTH:
                    if len(self.known) >= MAX_KNOWN:
                        self.known.clear()
                    self.known[word] = ids
            parts.append(ids)
        return np.frombuffer(b"".join(parts), "<i4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``."""
        return b"".join(map(self.text_of.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=1)
def piece_coder(path: str) -> PieceCoder:
    """The coder that all tasks of a Python worker share, with the words it remembers."""
    return PieceCoder(path)


def encoded(docs: DataFrame, key: str = "doc_id", text: str = "text", model: str | None = None) -> DataFrame:
    """``key`` and ``ids`` per row of ``docs``; null and empty texts have no ids.

    Rows that repeat are encoded each; extra columns are ignored.
    """
    path = model or model_path()
    source = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("__text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = piece_coder(path)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                found = [coder.encode(t.as_py()) for t in part.column(1)]
                ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(ends, np.concatenate(found))], [key, "ids"])

    return source.mapInArrow(run, f"`{key}` {source.schema[0].dataType.simpleString()}, ids array<int>")


def decoded(rows: DataFrame, key: str = "doc_id", ids: str = "ids", model: str | None = None) -> DataFrame:
    """``key`` and ``text`` per row of ``rows``; null ids give an empty text."""
    path = model or model_path()
    source = rows.select(F.col(key), F.coalesce(F.col(ids), F.array().cast("array<int>")).alias("__ids"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = piece_coder(path)
        for batch in batches:
            texts = [coder.decode(value.values.to_numpy()) for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], [key, "text"])

    return source.mapInArrow(run, f"`{key}` {source.schema[0].dataType.simpleString()}, text string")


def round_trips(docs: DataFrame, key: str = "doc_id", text: str = "text", model: str | None = None) -> DataFrame:
    """``key``, ``ids`` and ``exact``: whether the ids give the text back, character by character."""
    path = model or model_path()
    source = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("__text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = piece_coder(path)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                found, exact = [], []
                for value in part.column(1):
                    own = value.as_py()
                    found.append(coder.encode(own))
                    exact.append(coder.decode(found[-1]) == own)
                ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(ends, np.concatenate(found)), pa.array(exact)],
                    [key, "ids", "exact"])

    return source.mapInArrow(run, f"`{key}` {source.schema[0].dataType.simpleString()}, ids array<int>, exact boolean")


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's piece ids, and whether decoding them gives the document back."""
    return (round_trips(read_table(spark, base_dir, "documents"))
            .select("doc_id", F.size("ids").alias("n_ids"), "exact", "ids"))

"""Language identification with one Bloom filter that answers for all languages.

Each position of the filter holds one bit per language, in as many numbers as
the languages need.  Combining the positions of an n-gram gives the set of all languages that contain it; a text
belongs to the language that contains most of its n-grams, once the filters'
known rates of false hits are taken off.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tables import map_texts, read_table, saved

GRAM_BYTES = 5
# Positions of the filter (a power of two) and positions set per n-gram.
POSITIONS = 1 << 21
HASHES = 3
# Languages whose bits share one number.
GROUP = 64
# Labelled documents learned from, about, per language.
SAMPLE_PER_LANGUAGE = 1000
# An n-gram belongs to a language if so many of the sampled documents hold it; fewer
# are asked for in languages with few documents, whose n-grams seldom occur twice.
MIN_DOCUMENTS = 3
DOCUMENTS_PER_STEP = 10
UNDETERMINED = "und"
# A text counts as being in no learned language if its share of known n-grams lies so
# far below this one that chance can't explain it: by so many standard errors.
MIN_SCORE = 0.25
DOUBT = 2.0

LETTER = regex.compile(r"\p{L}")


def grams(text: str) -> np.ndarray:
    """All n-grams of the lower-case text between spaces, as numbers."""
    data = np.frombuffer(f" {text.lower()} ".encode(), dtype=np.uint8).astype(np.uint64)
    count = max(0, len(data) - GRAM_BYTES + 1)
    found = np.zeros(count, dtype=np.uint64)
    for at in range(GRAM_BYTES):
        found = found << np.uint64(8) | data[at:at + count]
    return found


def positions(found: np.ndarray) -> list[np.ndarray]:
    """The filter positions of each n-gram, one array per hash."""
    mixed = found * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    step = mixed >> np.uint64(32) | np.uint64(1)
    return [((mixed + np.uint64(k) * step) & np.uint64(POSITIONS - 1)).astype(np.int64) for k in range(HASHES)]


@dataclass
class LanguageFilters:
    """Learned languages, most frequent first, and the set of languages at each position.

    ``masks`` has one row per ``GROUP`` languages; ``false_hits`` is the share of
    unknown n-grams that each language's bits take for known.
    """

    languages: list[str]
    masks: np.ndarray
    false_hits: np.ndarray

    def predict(self, raw: bytes) -> tuple[str, float]:
        """Language of a UTF-8 text and the share of its n-grams known there.

        ``und`` if the text has no letter; without any known n-gram the most
        frequent language with score 0.
        """
        text = raw.decode("utf-8", "replace")
        if not self.languages or not LETTER.search(text):
            return UNDETERMINED, 0.0
        hits, total = np.zeros(len(self.languages), dtype=np.int64), 0
        for at in range(0, len(text), 1 << 20):
            found = grams(text[at:at + (1 << 20)])
            first, *rest = positions(found)
            for start, masks in zip(range(0, len(hits), GROUP), self.masks):
                sets = masks[first]
                for more in rest:
                    sets &= masks[more]
                own = hits[start:start + GROUP]
                own += [np.count_nonzero(sets & masks.dtype.type(1 << k)) for k in range(len(own))]
            total += len(found)
        shares = np.clip((hits / max(total, 1) - self.false_hits) / np.maximum(1 - self.false_hits, 1e-9), 0, 1)
        best = int(np.argmax(shares))
        return self.languages[best], float(shares[best])


def needed_documents(sampled: int) -> int:
    """How many of ``sampled`` documents of a language must hold an n-gram for it to count."""
    return min(MIN_DOCUMENTS, 1 + sampled // DOCUMENTS_PER_STEP)


def learn_languages(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                    per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageFilters:
    """Filters from about ``per_language`` documents of each language.

    Rows without text or language are left out.  Only counts per language and
    the filter's bits, a fixed number per language, reach the driver.
    """
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(F.col(lang).cast("string")).count().collect()}
    languages = sorted(counts, key=lambda name: (-counts[name], name))
    masks = np.zeros((-(-len(languages) // GROUP), POSITIONS), dtype=np.uint8 if len(languages) <= 8 else np.uint64)
    shares = np.zeros(len(languages))
    if not languages:
        return LanguageFilters(languages, masks, shares)
    buckets = 1 << 30
    share = F.create_map(*(F.lit(v) for name in languages
                           for v in (name, min(buckets, buckets * per_language // counts[name]))))
    sample = (rows.where(F.pmod(F.xxhash64(key), F.lit(buckets)) < share[F.col(lang).cast("string")])
              .select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")))

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.array(batch.column(0).to_pylist())
            for name in np.unique(names):
                texts = batch.column(1).take(pa.array(np.flatnonzero(names == name)))
                found, docs = np.unique(np.concatenate([np.unique(grams(t.as_py())) for t in texts]),
                                        return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([languages.index(name)] * len(found), pa.int32()), pa.array(found.view(np.int64)),
                     pa.array(docs)], ["language", "gram", "docs"])

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.concatenate(positions(np.asarray(batch.column(1)).view(np.uint64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.tile(np.asarray(batch.column(0)), HASHES)), pa.array(at)], ["language", "at"])

    kept = (sample.mapInArrow(gather, "language int, gram bigint, docs bigint")
            .groupBy("language", "gram").agg(F.sum("docs").alias("docs"))
            .where(F.col("docs") >= F.element_at(F.array(*(
                F.lit(needed_documents(min(counts[name], per_language))) for name in languages)), F.col("language") + 1)))
    words = (kept.mapInArrow(place, "language int, at bigint")
             .groupBy("language", F.expr("at div 64").alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(at % 64 as int)))").alias("bits")))
    if len(masks) > 1:
        words = saved(words, "languages")
    for group, sets in enumerate(masks):
        start = group * GROUP
        part = words.where(F.col("language").between(start, start + GROUP - 1)).toArrow()
        language, word, bits = (part.column(c).to_numpy() for c in range(3))
        for k in range(min(GROUP, len(languages) - start)):
            own = language == start + k
            plane = np.zeros(POSITIONS // 64, dtype="<i8")
            plane[word[own]] = bits[own]
            held = np.unpackbits(plane.view(np.uint8), bitorder="little")
            shares[start + k] = held.mean()
            sets |= held.astype(masks.dtype) << masks.dtype.type(k)
    return LanguageFilters(languages, masks, shares ** HASHES)


def identified(docs: DataFrame, filters: LanguageFilters, text: str = "text",
               keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` with ``lang_pred`` and ``score`` per row of ``docs``.

    Null texts and texts without a letter are ``und``.  The filters, of a fixed
    size per ``GROUP`` languages, travel with the tasks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)
    return map_texts(docs, lambda: shared.value.predict, "lang_pred string, score double", text, keep)


def least_score(characters: int) -> float:
    """The score that a text of this length needs; the shorter it is, the less it can tell."""
    return MIN_SCORE - DOUBT * 0.5 / max(characters, 1) ** 0.5


def known_language(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """The rows of ``docs`` whose text is in one of the languages its labels name.

    Learns from the labelled rows; texts without letters or with hardly any
    known n-gram go, all columns of the others stay.  If no row has a label,
    nothing can be learned and all rows stay.
    """
    filters = learn_languages(docs, key, text, lang)
    if not filters.languages:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def accepted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predict = shared.value.predict
        for batch in batches:
            texts = [t.as_py() or "" for t in batch.column(text)]
            found = [predict(t.encode()) for t in texts]
            yield batch.filter(pa.array(
                [name != UNDETERMINED and score >= least_score(len(t))
                 for t, (name, score) in zip(texts, found)], pa.bool_()))

    return docs.mapInArrow(accepted, docs.schema)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its predicted language; a quarter is held out from learning."""
    docs = read_table(spark, base_dir, "documents").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)))
    filters = learn_languages(docs.where(~F.col("held_out")))
    return identified(docs, filters, keep=("doc_id", "held_out"))

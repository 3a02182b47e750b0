"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Two fingerprints at distance ``2r`` or less always have a value in common that
lies within ``r`` bits of both.  So every distinct fingerprint emits all values
within ``r`` bits of itself, and fingerprints that meet on a value are linked:
one shuffle finds every close pair and no bucket can exceed the size of a ball.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.llm.tables import ROW, map_texts, read_table, saved, with_row_key

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
# Shingles hashed at once, so that a very long text needs little memory.
BLOCK = 1 << 16


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint (as a signed integer) of a UTF-8 text.

    Words are what ASCII white space separates, in ASCII lower case; each run
    of ``shingle_words`` words is hashed (all words together if there are
    fewer) and a bit is set if it is set in over half the hashes.  A text
    without words has the fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, count, BLOCK):
        part = words[start:min(start + BLOCK, count) + shingle_words - 1]
        shingles = (list(map(b" ".join, zip(*(part[k:] for k in range(shingle_words)))))
                    or [b" ".join(part)])
        hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    packed = np.packbits(2 * ones > count, bitorder="little")
    return int(packed.view("<i8")[0])


def close_pairs(points: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``(a, b)`` that join all of ``points(fp)`` at most ``max_distance`` bits apart.

    ``max_distance`` is even.  Points that share a value are at most that far
    apart, so linking each to the smallest of them loses no connection and
    makes no row per pair.
    """
    if max_distance % 2 or not 0 <= max_distance <= 4:
        raise ValueError("max_distance must be 0, 2 or 4")
    masks = [sum(1 << b for b in bits) for n in range(max_distance // 2 + 1)
             for bits in combinations(range(64), n)]
    signed = ", ".join(f"{m - (1 << 64) if m >> 63 else m}L" if m != 1 << 63 else
                       "-9223372036854775807L - 1L" for m in masks)
    # Few bytes make many rows here, so the points are spread over all tasks first.  They may
    # lie in few partitions by ``fp`` already, which Spark would keep: a hash deals them anew.
    tasks = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    balls = points.repartition(tasks, F.xxhash64("fp")).select(
        "fp", F.explode(F.expr(f"transform(array({signed}), m -> fp ^ m)")).alias("value"))
    met = balls.groupBy("value").agg(F.min("fp").alias("a"), F.collect_list("fp").alias("all"))
    return (met.where(F.size("all") > 1).select("a", F.explode("all").alias("b"))
            .where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))
            .distinct())


def grouped(docs: DataFrame, key: str, text: str, shingle_words: int, max_distance: int) -> DataFrame:
    """``(ROW, key, fp, root)`` per row of ``docs``; rows of one group share a ``root``."""
    rows = saved(map_texts(with_row_key(docs, key, text), lambda: lambda t: (simhash(t, shingle_words),),
                           "fp bigint", text, (*ROW, key)), "fingerprints")
    roots = saved(connected_components(close_pairs(rows.select("fp").distinct(), max_distance)), "near_duplicates")
    return (rows.join(roots, rows.fp == roots.node, "left")
            .select(*ROW, key, "fp", F.coalesce("root", "fp").alias("root")))


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                          shingle_words: int = SHINGLE_WORDS,
                          max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``(key, fingerprint, component_id)`` per row of ``docs``.

    ``component_id`` is the smallest key that a chain of links reaches, the
    row's own included.  Null and empty texts have the fingerprint zero and are
    linked like any other.  Rows that repeat are returned as often as they
    occur; a row without a key gets the group of its fingerprint, which is null
    if no row of the group has a key.  Extra columns are ignored.
    """
    rows = grouped(docs, key, text, shingle_words, max_distance)
    named = rows.groupBy("root").agg(F.min(key).alias("component_id"))
    return rows.join(named, "root").select(
        key, F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, key: str = "doc_id", text: str = "text",
                  shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` without near copies: of each group the row with the smallest key stays.

    Rows without a key come last in their group, and of equal keys one text is
    chosen.  Different texts that share a key are judged apart, so both stay
    unless they are near copies.
    """
    rows = grouped(docs, key, text, shingle_words, max_distance)
    first = F.struct(F.col(key).isNull().alias("last"), F.col(key).alias("key"), *ROW)
    chosen = rows.groupBy("root").agg(F.min(first).alias("first")).select("first.__id", "first.__hash").distinct()
    return (with_row_key(docs, key, text).join(chosen, ROW, "left_semi").dropDuplicates(ROW)
            .select(*docs.columns))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its fingerprint and its group of near copies."""
    return near_duplicate_groups(read_table(spark, base_dir, "documents"))

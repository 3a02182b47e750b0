"""Tumbling and sliding event-time windows over epoch-millisecond columns.

Windows are epoch-aligned and half-open ``[start, end)``; empty windows emit
nothing.  Window bounds are computed with integer arithmetic on epoch
milliseconds, which keeps them exact and inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.ranking import top_n

# Keys of a pane that are tried as leaders of its windows.
LEADERS = 32


def tumbling_start_ms(ts_ms: Column | str, size_ms: int) -> Column:
    c = F.col(ts_ms) if isinstance(ts_ms, str) else ts_ms
    return c - F.pmod(c, F.lit(size_ms))


def sliding_starts_ms(ts_ms: Column | str, size_ms: int, slide_ms: int) -> Column:
    """Array of the starts of every window holding the instant ``ts_ms``.

    Starts are the multiples of ``slide_ms`` in ``(ts - size, ts]``; a row is
    in ``ceil(size / slide)`` or ``floor(size / slide)`` windows.
    """
    c = F.col(ts_ms) if isinstance(ts_ms, str) else ts_ms
    last = c - F.pmod(c, F.lit(slide_ms))
    first_excl = (c - F.lit(size_ms))
    first = first_excl - F.pmod(first_excl, F.lit(slide_ms)) + F.lit(slide_ms)
    return F.sequence(first, last, F.lit(slide_ms))


def ms_to_ts(c: Column | str) -> Column:
    return F.timestamp_millis(F.col(c) if isinstance(c, str) else c)


def tumbling_agg(df: DataFrame, keys: Sequence[str], ts_ms: str, size_ms: int,
                 aggs: Sequence[Column]) -> DataFrame:
    """Aggregate per key and tumbling window; adds ``window_start_ms``."""
    return (df.withColumn("window_start_ms", tumbling_start_ms(ts_ms, size_ms))
            .groupBy(*keys, "window_start_ms").agg(*aggs))


def sliding_agg(df: DataFrame, keys: Sequence[str], ts_ms: str, size_ms: int,
                slide_ms: int, aggs: Sequence[Column]) -> DataFrame:
    """Aggregate per key and sliding window; adds ``window_start_ms``.

    Each row is expanded into the windows that hold it; the partial
    (map-side) aggregate then folds the copies before the shuffle.
    """
    return (df.withColumn("window_start_ms",
                          F.explode(sliding_starts_ms(ts_ms, size_ms, slide_ms)))
            .groupBy(*keys, "window_start_ms").agg(*aggs))


def pane_counts(df: DataFrame, keys: Sequence[str], ts_ms: str, slide_ms: int, *more: Column) -> DataFrame:
    """Row count ``_n`` per key and slide-sized pane starting at ``_pane``, with ``more`` aggregates."""
    return (df.withColumn("_pane", tumbling_start_ms(ts_ms, slide_ms))
            .groupBy(*keys, "_pane").agg(F.count(F.lit(1)).alias("_n"), *more))


def counts_from_panes(panes: DataFrame, keys: Sequence[str], size_ms: int, slide_ms: int,
                      out: str = "count") -> DataFrame:
    """Each pane's count added to the ``size / slide`` windows that hold it."""
    if size_ms % slide_ms:
        raise ValueError("pane counting needs size to be a multiple of slide")
    return (panes
            .withColumn("window_end_ms", F.explode(F.sequence(
                F.col("_pane") + F.lit(slide_ms), F.col("_pane") + F.lit(size_ms), F.lit(slide_ms))))
            .groupBy(*keys, "window_end_ms")
            .agg(F.sum("_n").alias(out)))


def sliding_count_by_panes(df: DataFrame, keys: Sequence[str], ts_ms: str,
                           size_ms: int, slide_ms: int,
                           out: str = "count") -> DataFrame:
    """Row count per key and sliding window, computed through panes.

    When the window size is a multiple of the slide, rows are first counted
    per slide-sized pane (one hash per row instead of one per window copy),
    then each pane count is added to the ``size / slide`` windows holding
    it.  Returns ``keys``, ``window_end_ms`` and ``out``.
    """
    return counts_from_panes(pane_counts(df, keys, ts_ms, slide_ms), keys, size_ms, slide_ms, out)


def leading_keys(panes: DataFrame, key: str, *group: Column | str) -> DataFrame:
    """The most frequent keys of each pane and ``group``, as ``_key``."""
    return panes.groupBy("_pane", *group).agg(F.max_by(key, "_n").alias("_key")).select("_key").distinct()


def of_keys(panes: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The panes whose ``key`` is a ``_key`` of ``keys``."""
    return panes.join(keys, panes[key].eqNullSafe(keys["_key"]), "left_semi")


def reaching_panes(panes: DataFrame, key: str, floors: DataFrame, size_ms: int, slide_ms: int) -> DataFrame:
    """The panes of all keys that can reach ``_floor`` rows in some window.

    ``floors`` holds ``window_end_ms``, ``_floor`` and maybe columns of ``panes``
    that it depends on.  A key that reaches a floor has at least an even share of
    it in one of the window's panes, so keys without such a pane are left out.
    """
    group = [c for c in floors.columns if c not in ("window_end_ms", "_floor")]
    lowest = (floors.select(*group, "_floor", F.explode(F.sequence(
                  F.col("window_end_ms") - F.lit(size_ms), F.col("window_end_ms") - F.lit(slide_ms),
                  F.lit(slide_ms))).alias("_pane"))
              .groupBy("_pane", *group).agg(F.min("_floor").alias("_floor")))
    able = (panes.join(F.broadcast(lowest), ["_pane", *group])
            .where(F.col("_n") * (size_ms // slide_ms) >= F.col("_floor"))
            .select(F.col(key).alias("_key")).distinct())
    return of_keys(panes, key, able)


def contending_panes(panes: DataFrame, key: str, size_ms: int, slide_ms: int, n: int) -> DataFrame:
    """The panes of all keys that can be among the ``n`` most frequent of some window.

    The keys that lead a pane are counted exactly in every window; the ``n``-th
    best of them is a floor for the window's ranking.
    """
    leaders = leading_keys(panes, key, F.pmod(F.xxhash64(key), F.lit(LEADERS)).alias("_part"))
    best = top_n(counts_from_panes(of_keys(panes, key, leaders), [key], size_ms, slide_ms, "_views"),
                 ["window_end_ms"], [F.col("_views").desc()], n, "_rank")
    floors = best.groupBy("window_end_ms").agg(
        F.when(F.count(F.lit(1)) == n, F.min("_views")).otherwise(0).alias("_floor"))
    return reaching_panes(panes, key, floors, size_ms, slide_ms)

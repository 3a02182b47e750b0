"""Counts of windows that are still open, each time the watermark passes a whole second.

The watermark is that of all sensors together, so a sensor's window reports
even if the sensor itself sent nothing new.  Windows that hold rows and are
still open lie between the watermark and the largest time seen, so every
arrival that moves the watermark concerns only those few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.arrival import prefix_max
from eventide.operators.windows import ms_to_ts, tumbling_start_ms
from eventide.sources.tables import read_table

SIZE_MS = 10_000
DELAY_MS = 1
TICK_MS = 1_000
# Stands for the whole second of a watermark that isn't there yet.
NEVER = -(1 << 62)
# Windows that were open before: their rows and emissions so far.
OPEN = "id string, start_ms long, rows long, emitted long"


def arrivals(readings: DataFrame, reached_ms: int | None = None, delay_ms: int = DELAY_MS) -> DataFrame:
    """Readings that have a time, each with the watermark it ``met``.

    ``reached_ms``, the largest time seen, carries on from earlier readings.
    """
    timed = prefix_max(readings.select("id", "timestamp", "seq").where("timestamp is not null"),
                       "seq", "timestamp", "_top", inclusive=False)
    return timed.withColumn("met", F.greatest("_top", F.lit(reached_ms).cast("long")) - delay_ms).drop("_top")


def window_counts(readings: DataFrame, before: DataFrame | None = None, reached_ms: int | None = None,
                  size_ms: int = SIZE_MS, delay_ms: int = DELAY_MS) -> DataFrame:
    """One row per sensor and window, with its ``events``: ``(seq, final, count)`` by rising ``seq``.

    ``before`` (``OPEN``) and ``reached_ms``, the largest time seen, carry on
    from earlier rows.  Rows whose window has closed are dropped.  Readings that
    already hold the watermark they ``met`` (:func:`arrivals`) are taken as they are.
    """
    arrived = readings if "met" in readings.columns else arrivals(readings, reached_ms, delay_ms)
    rows = arrived.withColumn("second", F.coalesce(F.floor(F.col("met") / TICK_MS), F.lit(NEVER)))
    rows = rows.withColumn("start_ms", tumbling_start_ms("timestamp", size_ms))

    # An arrival counts a row that came no later: exactly those rows met an earlier second.
    counts = rows.where(F.col("met").isNull() | (F.col("start_ms") + size_ms > F.col("met"))).groupBy(
        "id", "start_ms", "second").agg(F.count(F.lit(1)).alias("rows")).withColumn("emitted", F.lit(0).cast("long"))
    if before is not None:
        counts = counts.unionByName(before.withColumn("second", F.lit(NEVER - 1)))
    windows = counts.groupBy("id", "start_ms").agg(
        F.collect_list(F.struct("second", "rows")).alias("parts"), F.sum("rows").alias("rows"),
        F.max("emitted").alias("emitted"))

    events = F.transform("moves", lambda move: F.struct(
        move["seq"].alias("seq"), move["final"].alias("final"),
        F.aggregate("parts", F.lit(0).cast("long"), lambda total, part: total + F.when(
            part["second"] < move["second"], part["rows"]).otherwise(0)).alias("count")))
    return windows.join(watermark_moves(rows, size_ms, delay_ms), "start_ms", "left").select(
        "id", "start_ms", "rows", "emitted",
        F.coalesce(F.filter(events, lambda event: event["count"] > 0), F.array()).alias("events"))


def watermark_moves(rows: DataFrame, size_ms: int, delay_ms: int) -> DataFrame:
    """Per window, the arrivals that lift the watermark to or past a whole second while it is open."""
    def windows(watermark: str):
        first, last = (tumbling_start_ms(F.col(watermark) + more, size_ms) for more in (0, delay_ms))
        return F.sequence(first, last, F.lit(size_ms).cast("long"))

    lifts = (rows.where(F.floor((F.col("timestamp") - delay_ms) / TICK_MS) > F.col("second"))
             .groupBy("seq").agg((F.max("timestamp") - delay_ms).alias("now"), F.max("met").alias("met")))
    complete = F.filter(F.coalesce(windows("met"), F.array().cast("array<bigint>")),
                        lambda start: start + size_ms <= F.col("now"))
    touched = F.concat(F.transform(complete, lambda start: F.struct(start.alias("start_ms"), F.lit(True).alias("final"))),
                       F.transform(windows("now"), lambda start: F.struct(start.alias("start_ms"),
                                                                         F.lit(False).alias("final"))))
    return (lifts.select("seq", F.floor(F.col("now") / TICK_MS).alias("second"), F.inline(touched))
            .groupBy("start_ms").agg(F.array_sort(F.collect_list(F.struct("seq", "second", "final"))).alias("moves")))


def emissions(windows: DataFrame, size_ms: int = SIZE_MS) -> DataFrame:
    """The counts that ``windows`` (:func:`window_counts`) emit, numbered per sensor and window."""
    found = windows.select("id", "start_ms", "emitted", F.posexplode("events").alias("place", "event"))
    return found.select("id", ms_to_ts(F.col("start_ms") + size_ms).alias("window_end"),
                        (F.col("emitted") + F.col("place") + 1).cast("int").alias("emission"),
                        "event.seq", "event.count", "event.final")


def still_open(windows: DataFrame) -> DataFrame:
    """``OPEN`` rows of the windows that have emitted no final count."""
    return windows.where(~F.exists("events", lambda event: event["final"])).select(
        "id", "start_ms", "rows", (F.col("emitted") + F.size("events")).alias("emitted"))


def last_counts(open_windows: DataFrame, size_ms: int = SIZE_MS) -> DataFrame:
    """The final counts of windows that the end of the feed closes; no arrival causes them, so ``seq`` is null."""
    return open_windows.select("id", ms_to_ts(F.col("start_ms") + size_ms).alias("window_end"),
                               (F.col("emitted") + 1).cast("int").alias("emission"), F.lit(None).cast("long").alias("seq"),
                               F.col("rows").alias("count"), F.lit(True).alias("final"))


def early_results_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor and 10 s window: the count so far whenever an arrival lifts
    the watermark to or past a whole second, then the final count once the
    watermark reaches the window's end."""
    windows = window_counts(read_table(spark, base_dir, "sensor_readings"))
    return emissions(windows).unionByName(last_counts(still_open(windows)))

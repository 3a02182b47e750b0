"""Out-of-order data: watermarks, late rows, corrections and early results.

The watermark a row meets is the largest event time of all rows (of any
key) that arrived strictly before it, minus a delay.  It is computed once
per job as a column (see :mod:`eventide.operators.arrival`) and every rule
below is then a plain comparison, window and aggregate -- the batch form of
what a streaming engine decides row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.arrival import with_watermark_column
from eventide.operators.windows import ms_to_ts, tumbling_start_ms
from eventide.session import new_run_dir
from eventide.sinks.files import through_branches
from eventide.sources.tables import read_table


def _readings(spark, base_dir):
    return read_table(spark, base_dir, "sensor_readings")


def assign_event_time(spark: SparkSession, base_dir: str, delay_ms: int = 1) -> DataFrame:
    """Each reading with its event time and the watermark it meets."""
    r = with_watermark_column(_readings(spark, base_dir), "timestamp", delay_ms)
    return (r.select("seq", "id", ms_to_ts("timestamp").alias("event_time"), "wm")
            .withWatermark("event_time", f"{delay_ms} milliseconds"))


def tag_window_lateness(df: DataFrame, time_ms: str, size_ms: int, bound_ms: int,
                        lateness_ms: int = 0, reached_ms: int | None = None) -> DataFrame:
    """Add ``window_start_ms``, ``window_end_ms``, ``wm`` and ``status``.

    ``reached_ms`` is the largest time of the rows before ``df``, if there are any.

    A window counts as closed for a row once ``wm >= end - 1 ms``.  Status is
    ``on_time`` before that, ``correction`` while ``wm < end - 1 ms +
    lateness``, and ``dropped`` after.
    """
    r = with_watermark_column(df, time_ms, bound_ms)
    if reached_ms is not None:
        r = r.withColumn("wm", F.greatest("wm", F.lit(reached_ms - bound_ms)))
    start = tumbling_start_ms(time_ms, size_ms)
    closes = F.col("window_end_ms") - 1
    status = (F.when(F.col("wm").isNull() | (F.col("wm") < closes), F.lit("on_time"))
              .when(F.col("wm") < closes + F.lit(lateness_ms), F.lit("correction"))
              .otherwise(F.lit("dropped")))
    return (r.withColumn("window_start_ms", start)
            .withColumn("window_end_ms", start + F.lit(size_ms))
            .withColumn("status", status))


def out_of_order_window_count(spark: SparkSession, base_dir: str, bound_ms: int = 5_000,
                              size_ms: int = 10_000) -> DataFrame:
    """Rows per sensor and window, leaving out rows whose window had closed."""
    t = tag_window_lateness(_readings(spark, base_dir), "timestamp", size_ms, bound_ms)
    return (t.where(F.col("status") == "on_time")
            .groupBy("id", "window_start_ms", "window_end_ms")
            .agg(F.count(F.lit(1)).alias("count"))
            .select("id", ms_to_ts("window_start_ms").alias("window_start"),
                    ms_to_ts("window_end_ms").alias("window_end"), "count"))


def late_window_rows(spark: SparkSession, base_dir: str, size_ms: int = 10_000,
                     delay_ms: int = 1) -> DataFrame:
    """Every reading tagged with its window and whether that window had
    already closed when it arrived (the late side output).  Both kinds, and
    the counts of on-time rows per window, are written to a folder each."""
    t = tag_window_lateness(_readings(spark, base_dir), "timestamp", size_ms, delay_ms)
    tagged = through_branches(
        t.select("seq", "id", "timestamp", ms_to_ts("window_start_ms").alias("window_start"),
                 (F.col("status") != "on_time").alias("late")), "late", "late_window_rows")
    window_counts_of_on_time(tagged).write.parquet(new_run_dir(spark, "late_window_counts"))
    return tagged


def window_counts_of_on_time(tagged: DataFrame) -> DataFrame:
    """Main output of :func:`late_window_rows`: counts of rows not late."""
    return (tagged.where(~F.col("late")).groupBy("id", "window_start")
            .agg(F.count(F.lit(1)).alias("count")))


def tag_late_rows(df: DataFrame, time_ms: str, delay_ms: int = 1) -> DataFrame:
    """Add ``late``: the row's time is strictly below the watermark it meets."""
    r = with_watermark_column(df, time_ms, delay_ms)
    return r.withColumn("late", F.coalesce(F.col(time_ms) < F.col("wm"), F.lit(False)))


def late_rows(spark: SparkSession, base_dir: str, delay_ms: int = 1) -> DataFrame:
    """Every reading tagged on-time or late, without windows; each kind is
    written to its own folder."""
    tagged = tag_late_rows(_readings(spark, base_dir), "timestamp", delay_ms).select(
        "seq", "id", "timestamp", "late")
    return through_branches(tagged, "late", "late_rows")


def late_rate_hourly(spark: SparkSession, base_dir: str, delay_ms: int = 1,
                     size_ms: int = 3_600_000) -> DataFrame:
    """Per hour of event time: rows, late rows and their share."""
    t = tag_late_rows(_readings(spark, base_dir), "timestamp", delay_ms)
    return (t.groupBy(tumbling_start_ms("timestamp", size_ms).alias("w"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum(F.col("late").cast("long")).alias("late_rows"))
            .select(ms_to_ts("w").alias("window_start"), "rows", "late_rows",
                    (F.col("late_rows") / F.col("rows")).alias("late_share")))


def allowed_lateness(spark: SparkSession, base_dir: str, bound_ms: int = 5_000,
                     size_ms: int = 5_000, lateness_ms: int = 5_000) -> DataFrame:
    """First result per sensor and window from its on-time rows, then one
    corrected full count per late row inside the grace period.

    Corrections are numbered in arrival order within their (sensor, window)
    group; such a group is bounded by the window length, so the numbering
    window never holds more than one window's rows of one key.
    """
    t = tag_window_lateness(_readings(spark, base_dir), "timestamp", size_ms,
                            bound_ms, lateness_ms).where(F.col("status") != "dropped")
    grp = ["id", "window_end_ms"]
    on_time = F.sum(F.when(F.col("status") == "on_time", 1).otherwise(0)).over(
        Window.partitionBy(*grp))
    t = t.withColumn("_n0", on_time)
    firsts = (t.where(F.col("status") == "on_time")
              .groupBy(*grp).agg(F.count(F.lit(1)).alias("count"))
              .select(*grp, F.lit(1).alias("emission"), "count",
                      F.lit(False).alias("is_update")))
    corr = t.where(F.col("status") == "correction").withColumn(
        "_i", F.row_number().over(Window.partitionBy(*grp).orderBy("seq")))
    has_first = (F.col("_n0") > 0).cast("int")
    corrections = corr.select(
        *grp, (has_first + F.col("_i")).alias("emission"),
        (F.col("_n0") + F.col("_i")).alias("count"),
        ((has_first + F.col("_i")) > 1).alias("is_update"))
    out = firsts.unionByName(corrections)
    return out.select("id", ms_to_ts("window_end_ms").alias("window_end"),
                      F.col("emission").cast("int").alias("emission"),
                      F.col("count").cast("long").alias("count"), "is_update")


def early_results_periodic(spark: SparkSession, base_dir: str, size_ms: int = 10_000,
                           tick_ms: int = 1_000) -> DataFrame:
    """Count so far at every whole second after a window's first line, then
    the final count at the window end (arrival clock = ``ts``)."""
    buckets = line_buckets(read_table(spark, base_dir, "text_lines"), size_ms, tick_ms)
    return periodic_counts(buckets, size_ms, tick_ms)


def line_buckets(lines: DataFrame, size_ms: int = 10_000, tick_ms: int = 1_000) -> DataFrame:
    """Lines per window (``ws``) and first tick that counts them (``tb``)."""
    w = lines.select(tumbling_start_ms("ts", size_ms).alias("ws"),
                     # first tick at or after the line: it is counted from there
                     (F.ceil(F.col("ts") / tick_ms) * tick_ms).cast("long").alias("tb"),
                     "ts")
    return w.groupBy("ws", "tb").agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("first"))


def periodic_counts(per_bucket: DataFrame, size_ms: int = 10_000, tick_ms: int = 1_000) -> DataFrame:
    """The ticks and final counts of the windows in ``per_bucket``."""
    per_window = per_bucket.groupBy("ws").agg(
        F.collect_list(F.struct("tb", "n")).alias("buckets"),
        F.min("first").alias("first"), F.sum("n").alias("total"))
    first_tick = (F.floor(F.col("first") / tick_ms) * tick_ms + tick_ms).cast("long")
    last_tick = F.col("ws") + F.lit(size_ms - tick_ms)
    ticks = (per_window
             .where(first_tick <= last_tick)
             .select("ws", "buckets",
                     F.explode(F.sequence(first_tick, last_tick, F.lit(tick_ms))).alias("at"))
             .select("ws", "at",
                     F.aggregate(F.filter("buckets", lambda b: b["tb"] <= F.col("at")),
                                 F.lit(0).cast("long"), lambda acc, b: acc + b["n"]).alias("count"),
                     F.lit(False).alias("final")))
    finals = per_window.select("ws", (F.col("ws") + size_ms).alias("at"),
                               F.col("total").alias("count"), F.lit(True).alias("final"))
    return ticks.unionByName(finals).select(
        ms_to_ts("ws").alias("window_start"), ms_to_ts("at").alias("at"), "count", "final")


# --- reference SQL (DuckDB) for the tests ------------------------------------

_WM = """max(timestamp) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

ASSIGN_EVENT_TIME_REFERENCE_SQL = f"""
SELECT seq, id, epoch_ms(timestamp) AS event_time, {_WM} - 1 AS wm FROM sensor_readings"""

OUT_OF_ORDER_WINDOW_COUNT_REFERENCE_SQL = f"""
WITH t AS (SELECT id, timestamp, {_WM} - 5000 AS wm,
                  floor(timestamp / 10000)::BIGINT * 10000 AS ws FROM sensor_readings)
SELECT id, epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end, count(*) AS count
FROM t WHERE wm IS NULL OR wm < ws + 10000 - 1 GROUP BY id, ws"""

LATE_WINDOW_ROWS_REFERENCE_SQL = f"""
WITH t AS (SELECT seq, id, timestamp, {_WM} - 1 AS wm,
                  floor(timestamp / 10000)::BIGINT * 10000 AS ws FROM sensor_readings)
SELECT seq, id, timestamp, epoch_ms(ws) AS window_start,
       coalesce(wm >= ws + 10000 - 1, false) AS late FROM t"""

LATE_ROWS_REFERENCE_SQL = f"""
WITH t AS (SELECT seq, id, timestamp, {_WM} - 1 AS wm FROM sensor_readings)
SELECT seq, id, timestamp, coalesce(timestamp < wm, false) AS late FROM t"""

LATE_RATE_HOURLY_REFERENCE_SQL = f"""
WITH t AS (SELECT timestamp, coalesce(timestamp < {_WM} - 1, false) AS late FROM sensor_readings)
SELECT epoch_ms(floor(timestamp / 3600000)::BIGINT * 3600000) AS window_start,
       count(*) AS rows, sum(late::INTEGER)::BIGINT AS late_rows,
       sum(late::INTEGER) / count(*) AS late_share
FROM t GROUP BY floor(timestamp / 3600000)::BIGINT"""

ALLOWED_LATENESS_REFERENCE_SQL = f"""
WITH t AS (SELECT seq, id, timestamp, {_WM} - 5000 AS wm,
                  floor(timestamp / 5000)::BIGINT * 5000 + 5000 AS we FROM sensor_readings),
s AS (SELECT *, CASE WHEN wm IS NULL OR wm < we - 1 THEN 'on_time'
                     WHEN wm < we - 1 + 5000 THEN 'correction' ELSE 'dropped' END AS st FROM t),
n0 AS (SELECT id, we, sum(CASE WHEN st = 'on_time' THEN 1 ELSE 0 END) AS n0
       FROM s WHERE st <> 'dropped' GROUP BY id, we),
c AS (SELECT s.id, s.we, n0.n0,
             row_number() OVER (PARTITION BY s.id, s.we ORDER BY s.seq) AS i
      FROM s JOIN n0 USING (id, we) WHERE st = 'correction')
SELECT id, epoch_ms(we) AS window_end, 1 AS emission, n0::BIGINT AS count, false AS is_update
FROM n0 WHERE n0 > 0
UNION ALL
SELECT id, epoch_ms(we), ((n0 > 0)::INTEGER + i)::INTEGER, (n0 + i)::BIGINT,
       ((n0 > 0)::INTEGER + i) > 1 FROM c"""

EARLY_RESULTS_PERIODIC_REFERENCE_SQL = """
WITH l AS (SELECT ts, floor(ts / 10000)::BIGINT * 10000 AS ws FROM text_lines),
w AS (SELECT ws, min(ts) AS f, count(*) AS total FROM l GROUP BY ws),
ticks AS (SELECT ws, t FROM w,
          generate_series((floor(f / 1000)::BIGINT + 1) * 1000, ws + 9000, 1000) g(t))
SELECT epoch_ms(ticks.ws) AS window_start, epoch_ms(t) AS at,
       (SELECT count(*) FROM l WHERE l.ws = ticks.ws AND l.ts <= ticks.t) AS count, false AS final
FROM ticks
UNION ALL
SELECT epoch_ms(ws), epoch_ms(ws + 10000), total, true FROM w"""

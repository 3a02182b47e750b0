"""Structured Streaming forms of the flagship, the click/browse join, the
word counts and windowed aggregates under bounded disorder.

Every job takes a streaming DataFrame of the raw feed, so the source (a
folder of landed files, a message queue) is the caller's choice, and
returns a configured ``DataStreamWriter``: call ``.start()`` with any
trigger.  Outputs are written idempotently per micro-batch id, so a batch
replayed after a restart replaces its own output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.scalars import digits_only_to_long
from eventide.operators.joins import interval_join
from eventide.operators.windows import ms_to_ts, pane_counts
from eventide.plans.flagship import SLIDE_MS, WINDOW_MS, id_blocks, page_views, rank_panes, ranking_messages
from eventide.plans.text import SINGLE_SPACE_PATTERN, words
from eventide.streaming.snapshots import Snapshots


# Epoch values from here on are milliseconds: as seconds they lie beyond the year 5000.
MILLISECONDS_FROM = 100_000_000_000


def write_batch(df: DataFrame, out_dir: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``batch_id=<id>``, replacing any
    earlier attempt of the same batch."""
    (df.withColumn("batch_id", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(out_dir))


def inclusive_delay(delay_ms: int) -> str:
    """A watermark delay that keeps rows exactly ``delay_ms`` late: Spark drops
    rows whose time equals the watermark."""
    return f"{delay_ms + 1} milliseconds"


def closing_panes(behavior: DataFrame, checkpoint: str, delay: str,
                  publish: Callable[[DataFrame, Column, int], None]):
    """Call ``publish`` for each micro-batch with the views per item and 5 min
    pane, the condition on ``window_end_ms`` of the 1 h windows that now close,
    and the batch id.

    A window closes with the batch in which the largest event time minus ``delay``
    passes its end; views that come later than ``delay`` may miss closed windows.
    Between batches only the panes of open windows are kept, below ``checkpoint``:
    one count per item and pane, not one for each of the windows that hold it.
    """
    states = Snapshots(f"{checkpoint}/panes", "item_id long, _pane long, _n long, reached long")
    passed = F.unix_millis(F.timestamp_millis(F.max("reached")) - F.expr(f"INTERVAL {delay}"))

    def run(batch: DataFrame, batch_id: int) -> None:
        before = states.read(batch.sparkSession, batch_id - 1)
        views = page_views(batch).where(F.col("ts_ms").isNotNull())
        panes = (pane_counts(views, ["item_id"], "ts_ms", SLIDE_MS, F.max("ts_ms").alias("reached"))
                 .unionByName(before).groupBy("item_id", "_pane")
                 .agg(F.sum("_n").alias("_n"), F.max("reached").alias("reached")).persist())
        try:
            closed, closing = before.agg(passed).first()[0], panes.agg(passed).first()[0]
            end = F.col("window_end_ms")
            if closing is not None:
                publish(panes.where(F.col("_pane") < closing).select("item_id", "_pane", "_n"),
                        (end <= closing) & (F.lit(True) if closed is None else end > closed), batch_id)
            states.write(panes.where(F.col("_pane") + WINDOW_MS > F.lit(closing)), batch_id)
        finally:
            panes.unpersist()

    return behavior.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)


def hot_items_stream(behavior: DataFrame, out_dir: str, checkpoint: str,
                     delay: str = "1 hour", n: int = 3):
    """Top ``n`` viewed items per 1 h window sliding by 5 min, appended once
    per window when the watermark (max event time minus ``delay``) closes it."""
    def publish(panes: DataFrame, closing: Column, batch_id: int) -> None:
        ranked = rank_panes(panes, "item_id", n).where(closing)
        write_batch(ranked.select(ms_to_ts("window_end_ms").alias("window_end"), "item_id", "views",
                                  F.col("rank").cast("int").alias("rank")), out_dir, batch_id)

    return closing_panes(behavior, checkpoint, delay, publish)


def hot_items_changelog_stream(behavior: DataFrame, out_dir: str, checkpoint: str,
                               delay: str = "1 hour", n: int = 3):
    """The add messages of each window's ranking (:func:`ranking_messages`), as soon as the window closes."""
    def publish(panes: DataFrame, closing: Column, batch_id: int) -> None:
        write_batch(ranking_messages(id_blocks(panes), n, closing), out_dir, batch_id)

    return closing_panes(behavior, checkpoint, delay, publish)


def read_batches(spark: SparkSession, out_dir: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(out_dir).select(*columns)


def plausible_time(seconds: str) -> Column:
    """Event time for the watermark.  Some devices send milliseconds; read as
    seconds they would lie so far ahead that all later rows were late."""
    value = F.col(seconds)
    return F.timestamp_millis(F.when(value >= MILLISECONDS_FROM, value).otherwise(value * 1000))


def interval_join_stream(clicks: DataFrame, browses: DataFrame, out_dir: str,
                         checkpoint: str, delay_ms: int = 600_000,
                         look_back_s: int = 600):
    """Clicks joined to the same user's browses in ``[click - 10 min,
    click]`` on two watermarked streams; the range condition on the event-time
    columns lets Spark discard join state once the watermarks pass it.  State is
    kept per user and time slice, so a click only meets browses near its time."""
    c = (clicks.select("user_id", F.col("seq").alias("click_seq"),
                       digits_only_to_long("event_time").alias("click_time"), "page_id")
         .where(F.col("click_time").isNotNull())
         .withColumn("click_ts", plausible_time("click_time"))
         .withWatermark("click_ts", inclusive_delay(delay_ms)))
    b = (browses.select("user_id", F.col("seq").alias("browse_seq"),
                        digits_only_to_long("event_time").alias("browse_time"), "product_id")
         .where(F.col("browse_time").isNotNull())
         .withColumn("browse_ts", plausible_time("browse_time"))
         .withWatermark("browse_ts", inclusive_delay(delay_ms)))
    pairs = interval_join(c, b, ["user_id"], "click_time", "browse_time", -look_back_s, 0).where(
        (F.col("browse_ts") >= F.col("click_ts") - F.expr(f"INTERVAL {look_back_s} SECONDS"))
        & (F.col("browse_ts") <= F.col("click_ts"))).select(
        c["user_id"], "click_seq", "click_time", "page_id", "browse_seq", "browse_time", "product_id")
    return (pairs.writeStream.outputMode("append").format("parquet")
            .option("path", out_dir).option("checkpointLocation", checkpoint))


def word_totals_stream(lines: DataFrame, out_dir: str, checkpoint: str):
    """Running count per word (lines split at single spaces), emitting the
    updated counts of each micro-batch; the latest row per word is its
    total so far."""
    counts = (words(lines, SINGLE_SPACE_PATTERN, keep=()).groupBy("word")
              .agg(F.count(F.lit(1)).alias("count")))

    def emit(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_dir, batch_id)

    return (counts.writeStream.outputMode("update").foreachBatch(emit)
            .option("checkpointLocation", checkpoint))


def read_word_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each word's latest emitted count."""
    return (spark.read.parquet(out_dir).groupBy("word")
            .agg(F.max_by("count", "batch_id").alias("count")))


def tumbling_word_count_stream(lines: DataFrame, out_dir: str, checkpoint: str,
                               delay: str = "1 second", size: str = "5 seconds"):
    """Word counts per 5 s window of arrival time, each window emitted once
    when the watermark passes its end."""
    timed = (lines.withColumn("arrival", F.timestamp_millis("ts"))
             .withWatermark("arrival", delay))
    w = words(timed, keep=("arrival",))
    counts = (w.groupBy(F.window("arrival", size), "word").agg(F.count(F.lit(1)).alias("count"))
              .select(F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), "word", "count"))
    return (counts.writeStream.outputMode("append").format("parquet")
            .option("path", out_dir).option("checkpointLocation", checkpoint))


def window_aggregate_stream(df: DataFrame, keys: list[str], time_ms: str, size: str,
                            delay: str, aggs: list, out_dir: str, checkpoint: str,
                            slide: str | None = None):
    """Aggregates per key and event-time window on a stream, each window
    appended once the watermark (largest time seen minus ``delay``) passes
    its end; rows arriving behind the watermark are dropped, as bounded
    disorder allows.  Works for tumbling (``slide=None``) and sliding windows.
    """
    timed = df.withColumn("_event_time", F.timestamp_millis(time_ms)).withWatermark(
        "_event_time", delay)
    win = F.window("_event_time", size, slide) if slide else F.window("_event_time", size)
    grouped = timed.groupBy(*keys, win).agg(*aggs)
    values = [c for c in grouped.columns if c not in (*keys, "window")]
    out = grouped.select(*keys, F.col("window.start").alias("window_start"),
                         F.col("window.end").alias("window_end"), *values)
    return (out.writeStream.outputMode("append").format("parquet")
            .option("path", out_dir).option("checkpointLocation", checkpoint))


def register_stream_table(readings: DataFrame, name: str,
                          delay: str = "0 seconds") -> DataFrame:
    """Readings as a named streaming table ``(id, ts, temp)`` with ``ts``
    as its event-time column; queries on ``name`` are themselves streams and
    can be read back in append mode."""
    table = (readings.select("id", F.timestamp_millis("timestamp").alias("ts"),
                             F.col("temperature").alias("temp"))
             .withWatermark("ts", delay))
    table.createOrReplaceTempView(name)
    return table

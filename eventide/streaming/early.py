"""Early results of open windows on live feeds.

What an arrival causes depends on all rows before it, so each micro-batch is
read in arrival order from where the last one ended.  Only windows that are
still open are carried on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.plans import early
from eventide.plans.lateness import line_buckets, periodic_counts
from eventide.streaming.jobs import write_batch
from eventide.streaming.snapshots import Snapshots

# One row per open window, and one with the largest time seen so far.
WINDOWS = f"{early.OPEN}, reached long"
COUNTS = ["id", "window_end", "emission", "seq", "count", "final"]
BUCKETS = "ws long, tb long, n long, first long, reached long"
TICKS = ["window_start", "at", "count", "final"]


def furthest(batch: DataFrame, time_ms: str, reached: int | None) -> int | None:
    """The largest time of a batch and of all rows before it."""
    return batch.agg(F.greatest(F.max(time_ms), F.lit(reached).cast("long"))).first()[0]


def with_clock(state: DataFrame, reached: int | None) -> DataFrame:
    """``state`` and one row that holds the largest time seen."""
    return state.unionByName(state.sparkSession.createDataFrame([(reached,)], "reached long"), allowMissingColumns=True)


def early_results_event_time_stream(readings: DataFrame, out_dir: str, state_dir: str, checkpoint: str):
    """The rows of :func:`eventide.plans.early.early_results_event_time`, each
    in the micro-batch that causes it; :func:`last_event_time_counts` gives
    those of the windows still open when the feed ends."""
    states = Snapshots(state_dir, WINDOWS)

    def run(batch: DataFrame, batch_id: int) -> None:
        before = states.read(batch.sparkSession, batch_id - 1)
        reached = before.agg(F.max("reached")).first()[0]
        # Counts, moves of the watermark and the clock all read the arrivals.
        arrived = early.arrivals(batch, reached).persist()
        windows = early.window_counts(arrived, before.where("start_ms is not null").drop("reached"), reached).persist()
        try:
            write_batch(early.emissions(windows), out_dir, batch_id)
            states.write(with_clock(early.still_open(windows), furthest(arrived, "timestamp", reached)), batch_id)
        finally:
            windows.unpersist()
            arrived.unpersist()

    return readings.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)


def last_event_time_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    return early.last_counts(Snapshots(state_dir, WINDOWS).latest(spark).where("start_ms is not null"))


def early_results_periodic_stream(lines: DataFrame, out_dir: str, state_dir: str, checkpoint: str,
                                  size_ms: int = 10_000):
    """The rows of :func:`eventide.plans.lateness.early_results_periodic`, each
    as soon as the clock has passed its time, whether or not lines arrived since
    the last; :func:`last_periodic_counts` gives those after the feed's end."""
    states = Snapshots(state_dir, BUCKETS)

    def run(batch: DataFrame, batch_id: int) -> None:
        before = states.read(batch.sparkSession, batch_id - 1)
        reached = before.agg(F.max("reached")).first()[0]
        now = furthest(batch, "ts", reached)
        buckets = (before.where("ws is not null").drop("reached").unionByName(line_buckets(batch, size_ms))
                   .groupBy("ws", "tb").agg(F.sum("n").alias("n"), F.min("first").alias("first")).persist())
        try:
            write_batch(due(periodic_counts(buckets, size_ms), reached).where(
                F.unix_millis("at") < F.lit(now).cast("long")), out_dir, batch_id)
            states.write(with_clock(buckets.where(F.col("ws") + size_ms >= F.lit(now).cast("long")), now), batch_id)
        finally:
            buckets.unpersist()

    return lines.select("ts").writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)


def due(ticks: DataFrame, reached: int | None) -> DataFrame:
    """The ticks that the clock hadn't passed before."""
    return ticks if reached is None else ticks.where(F.unix_millis("at") >= reached)


def last_periodic_counts(spark: SparkSession, state_dir: str, size_ms: int = 10_000) -> DataFrame:
    state = Snapshots(state_dir, BUCKETS).latest(spark)
    return due(periodic_counts(state.where("ws is not null"), size_ms), state.agg(F.max("reached")).first()[0])

"""Window counts on a live feed: published when the window closes, corrected for late rows.

Whether a row is on time depends on the largest time of all rows before it, so
each micro-batch is scanned in arrival order from where the last one ended.
Only windows that can still change are carried on: those not yet published and
those in their grace period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.windows import ms_to_ts
from eventide.plans.lateness import tag_window_lateness
from eventide.streaming.jobs import write_batch
from eventide.streaming.snapshots import Snapshots

WINDOW = ["id", "window_end_ms"]
# One row per open window, and one with the largest time seen so far.
STATE = "id string, window_end_ms long, on_time long, corrections long, published boolean, reached long"
RESULT = ["id", "window_end", "emission", "count", "is_update"]


def allowed_lateness_stream(readings: DataFrame, out_dir: str, state_dir: str, checkpoint: str,
                            bound_ms: int = 5_000, size_ms: int = 5_000, lateness_ms: int = 5_000):
    """Counts per sensor and window below ``out_dir``, with one corrected full count per late row.

    The rows are those of :func:`eventide.plans.lateness.allowed_lateness`,
    however the feed is cut into batches; :func:`unpublished` gives those of
    the windows that are still open when the feed ends.
    """
    states = Snapshots(state_dir, STATE)

    def run(batch: DataFrame, batch_id: int) -> None:
        before = states.read(batch.sparkSession, batch_id - 1)
        reached = before.agg(F.max("reached")).first()[0]
        rows = tag_window_lateness(batch, "timestamp", size_ms, bound_ms, lateness_ms, reached).persist()
        now = batch.agg(F.greatest(F.max("timestamp"), F.lit(reached).cast("long"))).first()[0]
        try:
            new = rows.where("status != 'dropped'").groupBy(*WINDOW).agg(
                F.count_if(F.col("status") == "on_time").alias("on_time"), F.lit(0).cast("long").alias("corrections"),
                F.count_if(F.col("status") == "correction").alias("late"), F.lit(False).alias("published"))
            open_windows = (before.where("reached is null").drop("reached").withColumn("late", F.lit(0).cast("long"))
                            .unionByName(new).groupBy(*WINDOW).agg(
                                *(F.sum(c).alias(c) for c in ("on_time", "corrections", "late")),
                                F.max("published").alias("published")).persist())
            closed = F.col("window_end_ms") - 1 <= F.lit(now).cast("long") - bound_ms
            write_batch(first_counts(open_windows.where(closed & ~F.col("published")))
                        .unionByName(corrected(rows, open_windows)), out_dir, batch_id)
            live = open_windows.where(F.col("window_end_ms") - 1 + lateness_ms > F.lit(now).cast("long") - bound_ms)
            states.write(
                live.select(*WINDOW, "on_time", (F.col("corrections") + F.col("late")).alias("corrections"),
                            (F.col("published") | closed).alias("published"))
                .unionByName(batch.sparkSession.createDataFrame([(now,)], "reached long"), allowMissingColumns=True),
                batch_id)
            open_windows.unpersist()
        finally:
            rows.unpersist()

    return readings.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)


def first_counts(windows: DataFrame) -> DataFrame:
    """The first result of each window that has rows on time."""
    return windows.where("on_time > 0").select(
        "id", ms_to_ts("window_end_ms").alias("window_end"), F.lit(1).alias("emission"),
        F.col("on_time").alias("count"), F.lit(False).alias("is_update"))


def corrected(rows: DataFrame, windows: DataFrame) -> DataFrame:
    """One full count per late row of a batch, numbered on from the window's earlier results."""
    late = rows.where("status = 'correction'").withColumn(
        "number", F.row_number().over(Window.partitionBy(*WINDOW).orderBy("seq")))
    number = F.col("corrections") + F.col("number")
    emission = (number + (F.col("on_time") > 0).cast("int")).cast("int")
    return late.select(*WINDOW, "number").join(windows, WINDOW).select(
        "id", ms_to_ts("window_end_ms").alias("window_end"), emission.alias("emission"),
        (F.col("on_time") + number).alias("count"), (emission > 1).alias("is_update"))


def unpublished(spark: SparkSession, state_dir: str) -> DataFrame:
    """First results of the windows still open when the feed ends."""
    return first_counts(Snapshots(state_dir, STATE).latest(spark).where("not published"))

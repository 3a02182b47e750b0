"""Restartable counts of anchored periods on a stream.

A period's end depends on the arrival clock -- the largest time seen up to
each row, across all sensors -- which a keyed stateful operator cannot see.
So each micro-batch is a bounded computation: it adds the periods that the
batch before left open to its own rows, and counts periods as the batch job
does.  What the clock has passed is written out; only periods that can still
grow are stored, so an idle sensor leaves no state.

A batch that runs again after a failure starts from the same stored periods and
replaces its own output: no period is lost or written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.arrival import with_arrival_clock
from eventide.plans.timers import PERIOD_MS, anchored_periods
from eventide.streaming.jobs import write_batch
from eventide.streaming.snapshots import Snapshots

# Open periods by sensor and start, and one row with the clock reached so far.
STATE = "id string, start_ms long, count long, reached long"


def process_batch(batch: DataFrame, batch_id: int, out_dir: str, states: Snapshots, period_ms: int) -> None:
    spark = batch.sparkSession
    before = states.read(spark, batch_id - 1)
    reached = F.lit(before.agg(F.max("reached")).first()[0]).cast("long")
    clock = batch.agg(F.greatest(F.max("timestamp"), reached)).first()[0]
    rows = with_arrival_clock(batch.select("id", "timestamp", "seq"), "timestamp").select(
        "id", F.greatest("clock", reached).alias("clock"), F.lit(1).cast("long").alias("n"))
    opened = before.where("reached is null").select("id", F.col("start_ms").alias("clock"), F.col("count").alias("n"))
    periods = anchored_periods(rows.unionByName(opened), period_ms).persist()
    try:
        end = F.col("start_ms") + period_ms
        write_batch(periods.where(end < clock).select("id", end.alias("end_ms"), "count"), out_dir, batch_id)
        states.write(periods.where(end >= clock).withColumn("reached", F.lit(None).cast("long")).unionByName(
            spark.createDataFrame([(clock,)], "reached long"), allowMissingColumns=True), batch_id)
    finally:
        periods.unpersist()


def anchored_count_stream(readings: DataFrame, out_dir: str, state_dir: str, checkpoint: str,
                          period_ms: int = PERIOD_MS, trigger_interval: str = "1 second"):
    """Writer for the stream; started with the default trigger it runs a
    micro-batch every ``trigger_interval``."""
    states = Snapshots(state_dir, STATE)

    def run(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch, batch_id, out_dir, states, period_ms)
    return (readings.writeStream.foreachBatch(run)
            .option("checkpointLocation", checkpoint)
            .trigger(processingTime=trigger_interval))


def closed_periods(spark: SparkSession, out_dir: str) -> DataFrame:
    return (spark.read.schema("id string, end_ms long, count long, batch_id long").parquet(out_dir)
            .drop("batch_id"))


def flush_at_end(spark: SparkSession, state_dir: str, period_ms: int = PERIOD_MS) -> DataFrame:
    """Periods still open when the stream ends, closed by the end of input."""
    return Snapshots(state_dir, STATE).latest(spark).where("reached is null").select(
        "id", (F.col("start_ms") + period_ms).alias("end_ms"), "count")

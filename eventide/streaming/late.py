"""Splitting a live feed into on-time and late rows.

A row is late if its time lies below the watermark it meets: the largest time
of all rows that arrived before it, less the allowed delay.  Rows of the same
micro-batch count too, so each batch is scanned in arrival order, starting
from the largest time that the batches before it have seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.arrival import with_watermark_column
from eventide.streaming.jobs import write_batch
from eventide.streaming.snapshots import snapshot_path


def late_rows_stream(readings: DataFrame, on_time_dir: str, late_dir: str, state_dir: str, checkpoint: str,
                     delay_ms: int = 1):
    """Write on-time and late readings to their own folders.

    The largest time is stored under the batch id, so a batch that runs again
    after a failure splits its rows in the same way.
    """
    def split(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        reached = largest_time(spark, state_dir, batch_id - 1)
        met = F.greatest("wm", F.lit(None if reached is None else reached - delay_ms).cast("long"))
        tagged = (with_watermark_column(batch, "timestamp", delay_ms)
                  .withColumn("late", F.coalesce(F.col("timestamp") < met, F.lit(False))).drop("wm").persist())
        try:
            write_batch(tagged.where(~F.col("late")).drop("late"), on_time_dir, batch_id)
            write_batch(tagged.where("late").drop("late"), late_dir, batch_id)
            (tagged.agg(F.greatest(F.max("timestamp"), F.lit(reached).cast("long")).alias("reached"))
             .write.mode("overwrite").parquet(snapshot_path(state_dir, batch_id)))
        finally:
            tagged.unpersist()

    return readings.writeStream.foreachBatch(split).option("checkpointLocation", checkpoint)


def largest_time(spark: SparkSession, state_dir: str, batch_id: int) -> int | None:
    """The largest time seen up to and including a batch."""
    if batch_id < 0:
        return None
    return spark.read.schema("reached long").parquet(snapshot_path(state_dir, batch_id)).first()["reached"]

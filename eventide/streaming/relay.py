"""Relay string messages from one message-queue topic to another.

Values are decoded as UTF-8 strings and published unchanged, without a key.
The input and output topics must differ (relaying into the topic being read
would loop forever).  Offsets are tracked in the query checkpoint, so a
restart neither loses nor repeats messages beyond the sink's own
at-least-once delivery.  Needs Spark's Kafka connector on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_topic(spark: SparkSession, brokers: str, topic: str,
               starting_offsets: str = "latest", options: dict | None = None) -> DataFrame:
    """Message values of ``topic`` as strings; with no stored offsets the
    stream starts at the latest offset."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", brokers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(F.col("value").cast("string").alias("value"))


def relay(values: DataFrame, brokers: str, out_topic: str, checkpoint: str,
          in_topic: str | None = None):
    """Writer publishing each value, unchanged and keyless, to ``out_topic``."""
    if in_topic is not None and in_topic == out_topic:
        raise ValueError("the output topic must differ from the input topic")
    return (values.select("value").writeStream.format("kafka")
            .option("kafka.bootstrap.servers", brokers)
            .option("topic", out_topic)
            .option("checkpointLocation", checkpoint))

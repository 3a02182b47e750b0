"""Declared schemas of the event feeds and their loaders.

Schemas are fixed, never inferred: a feed whose files disagree with the
declaration fails at read time instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column layout of each feed, in file order.
SCHEMAS: dict[str, str] = {
    "user_behavior": "user_id BIGINT, item_id BIGINT, category_id BIGINT, "
                     "behavior STRING, ts BIGINT, seq BIGINT",
    "sensor_readings": "id STRING, timestamp BIGINT, temperature DOUBLE, seq BIGINT",
    "sensor_lines": "line_no BIGINT, line STRING",
    "sensor_switches": "id STRING, duration_ms BIGINT, ts BIGINT, seq BIGINT",
    "login_events": "user_id STRING, ip STRING, event_type STRING, "
                    "event_time BIGINT, seq BIGINT",
    "order_events": "order_id STRING, event_type STRING, event_time BIGINT, seq BIGINT",
    "product_browses": "user_id STRING, event_time STRING, event_type STRING, "
                       "product_id STRING, product_price STRING, seq BIGINT",
    "page_clicks": "user_id STRING, event_time STRING, event_type STRING, "
                   "page_id STRING, seq BIGINT",
    "text_lines": "line_id BIGINT, ts BIGINT, line STRING",
    "sensor_arrivals": "id STRING, received_ms BIGINT, timestamp BIGINT, temperature DOUBLE, seq BIGINT",
    "tag_lists": "key STRING, items ARRAY<STRING>, seq BIGINT",
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one feed with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_stream_table(spark: SparkSession, folder: str, name: str,
                      files_per_batch: int = 1) -> DataFrame:
    """Read a folder of Parquet files of one feed as an unbounded stream.

    Files are taken oldest first, ``files_per_batch`` per micro-batch, so a
    feed landed file by file in arrival order is replayed in that order.
    """
    return (spark.readStream.schema(SCHEMAS[name])
            .option("maxFilesPerTrigger", files_per_batch)
            .option("pathGlobFilter", "*.parquet")
            .parquet(folder))


def read_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """An unbounded stream of text lines from a socket, as column ``line``.

    Meant for demonstrations: a socket source keeps no offsets and cannot
    replay after a failure; production feeds land as files or in a message
    queue (see :func:`read_stream_table`).
    """
    return (spark.readStream.format("socket").option("host", host).option("port", port)
            .load().withColumnRenamed("value", "line"))

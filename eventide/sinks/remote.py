"""Delivery to remote stores in bounded requests from every task.

Rows are prepared as payloads with column expressions (stable ids, text
bodies, latest value per key), then each task opens one client, sends its
rows in chunks (a Redis pipeline, an Elasticsearch bulk request) and closes
the client, also on failure.  Nothing passes through the driver.

Clients implement ``send(chunk: list[dict])`` and ``close()``; there is a
network client per store.  Where no service is reachable, the same requests can
be recorded in a shared folder instead and read back with Spark.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def deliver(payloads: DataFrame, make_client: Callable[[], object], chunk_size: int) -> None:
    """Send every row of ``payloads`` (as dicts) in chunks of ``chunk_size``."""
    def per_task(rows: Iterable) -> None:
        client = make_client()
        try:
            chunk: list[dict] = []
            for r in rows:
                chunk.append(r.asDict())
                if len(chunk) >= chunk_size:
                    client.send(chunk)
                    chunk = []
            if chunk:
                client.send(chunk)
        finally:
            client.close()
    payloads.foreachPartition(per_task)


# --- key-value hash ------------------------------------------------------------

class RedisHashClient:
    """``HSET hash field value`` for each row, pipelined per chunk."""

    def __init__(self, hash_name: str, **connection):
        import redis

        self.hash_name = hash_name
        self.conn = redis.Redis(**connection)

    def send(self, chunk: list[dict]) -> None:
        pipe = self.conn.pipeline(transaction=False)
        for r in chunk:
            pipe.hset(self.hash_name, r["field"], r["value"])
        pipe.execute()

    def close(self) -> None:
        self.conn.close()


def record_requests(payloads: DataFrame, folder: str, chunk_size: int) -> None:
    """Write the requests that :func:`deliver` would send as JSON lines.

    Each row carries the ``task`` and the number of the ``request`` it belongs
    to; a request holds at most ``chunk_size`` rows.  Spark writes the files, so
    they may lie in any store and appear only when the job commits.
    """
    place = F.monotonically_increasing_id()
    (payloads.withColumn("task", F.shiftright(place, 33))
     .withColumn("request", F.floor(place.bitwiseAND((1 << 33) - 1) / chunk_size))
     .write.mode("append").json(folder))


def hash_payloads(df: DataFrame, field_col: str, value_col: str,
                  render: Callable[[str], Column], order: str = "seq") -> DataFrame:
    """One ``(field, value)`` per field: the value of its latest row as text.

    Only the values that stay are rendered.
    """
    latest = (df.select(F.col(field_col).alias("field"), F.col(value_col).alias("value"), order)
              .where(F.col("value").isNotNull())
              .groupBy("field").agg(F.max_by("value", order).alias("value")))
    return latest.select("field", render("value").alias("value"))


def read_folder_hash(spark: SparkSession, folder: str, hash_name: str) -> DataFrame:
    """The hash as last written: per field, the value of the latest batch."""
    recs = spark.read.schema("batch long, field string, value string").json(
        f"{folder}/{hash_name}")
    return recs.groupBy("field").agg(F.max_by("value", "batch").alias("value"))


# --- search index --------------------------------------------------------------

class HttpBulkIndexClient:
    """Bulk ``index`` requests to an Elasticsearch-compatible endpoint."""

    def __init__(self, base_url: str, index: str, timeout_s: float = 30.0):
        self.url = base_url.rstrip("/") + "/_bulk"
        self.index, self.timeout = index, timeout_s

    def send(self, chunk: list[dict]) -> None:
        import urllib.request

        lines = []
        for r in chunk:
            lines.append(json.dumps({"index": {"_index": self.index, "_id": r["doc_id"]}}))
            lines.append(r["body"])
        req = urllib.request.Request(self.url, data=("\n".join(lines) + "\n").encode(),
                                     headers={"Content-Type": "application/x-ndjson"})
        with urllib.request.urlopen(req, timeout=self.timeout) as resp:
            reply = json.loads(resp.read())
        if reply.get("errors"):
            raise RuntimeError("bulk request reported errors")

    def close(self) -> None:
        pass


def read_folder_index(spark: SparkSession, folder: str, index: str) -> DataFrame:
    """Documents of the index: one per id (a re-sent id replaces its twin)."""
    recs = spark.read.schema("doc_id string, body string").json(f"{folder}/{index}")
    return recs.groupBy("doc_id").agg(F.max("body").alias("body"))


def hash_stream_batch(folder_or_factory, hash_name: str, field_col: str, value_col: str,
                      render: Callable[[str], Column], pipeline_size: int = 500):
    """``foreachBatch`` callback writing each micro-batch's latest value per
    field to the hash.  Pass a shared folder (recorded requests, batch id
    kept so the latest batch wins on read) or a factory
    ``make_client(batch_id)`` for a live store."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        payloads = hash_payloads(batch, field_col, value_col, render)
        if isinstance(folder_or_factory, str):
            record_requests(payloads.withColumn("batch", F.lit(batch_id)),
                            f"{folder_or_factory}/{hash_name}", pipeline_size)
        else:
            deliver(payloads, lambda: folder_or_factory(batch_id), pipeline_size)
    return apply


def index_stream_batch(folder_or_factory, index: str, documents, bulk_size: int = 10):
    """``foreachBatch`` callback indexing each micro-batch's documents
    (``documents`` maps the batch to ``doc_id, body`` rows) in bulk
    requests; a replayed batch re-sends the same ids, which overwrite.
    Pass a shared folder (recorded requests) or a client factory."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        if isinstance(folder_or_factory, str):
            record_requests(documents(batch), f"{folder_or_factory}/{index}", bulk_size)
        else:
            deliver(documents(batch), folder_or_factory, bulk_size)
    return apply

"""Reminders on the machine's own clock: a follow-up some time after a row reaches the job."""

from __future__ import annotations

import time
from collections.abc import Iterator
from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from eventide.plans.progress import REMIND_AFTER_MS
from eventide.streaming.gate import ROCKSDB

REMINDER = "id string, due_ms long, fired_ms long"


class Reminders(StatefulProcessor):
    """One timer per key and due time; the state store drops it once it has fired."""

    def __init__(self, after_ms: int) -> None:
        self.after_ms = after_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        for _ in rows:
            pass
        self.handle.registerTimer(timerValues.getCurrentProcessingTimeInMs() + self.after_ms)
        yield pd.DataFrame()

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame({"id": [key[0]], "due_ms": [expiredTimerInfo.getExpiryTimeInMs()],
                            "fired_ms": [timerValues.getCurrentProcessingTimeInMs()]})

    def close(self) -> None:
        pass


def arrival_time_reminders_stream(arrivals: DataFrame, after_ms: int = REMIND_AFTER_MS) -> DataFrame:
    """``REMINDER`` rows, ``after_ms`` after a row's micro-batch started.

    Rows of a sensor in the same micro-batch arrive at the same time and share
    a reminder.  Reminders fire without new rows, as long as the query runs with
    a processing-time trigger; those due while it is stopped fire after it resumes.
    """
    arrivals.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    return arrivals.select("id").groupBy("id").transformWithStateInPandas(
        statefulProcessor=Reminders(after_ms), outputStructType=REMINDER, outputMode="append", timeMode="ProcessingTime")


def run_until_fired(query: StreamingQuery, after_ms: int = REMIND_AFTER_MS) -> None:
    """Wait until the feed has nothing new and every reminder has fired, then stop the query."""
    last_input = time.time() * 1000
    try:
        while query.isActive:
            progress = query.lastProgress
            if progress is not None:
                started = datetime.fromisoformat(progress["timestamp"].replace("Z", "+00:00")).timestamp() * 1000
                if progress["numInputRows"]:
                    last_input = max(last_input, started + progress["durationMs"].get("triggerExecution", 0))
                elif started > last_input + after_ms:
                    return
            query.awaitTermination(1)
        if query.exception() is not None:
            raise query.exception()
    finally:
        query.stop()

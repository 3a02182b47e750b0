"""Timer-driven jobs on the arrival clock: anchored periods, rising-temperature
alerts and order payment timeouts.

The arrival clock of a row is the largest event time seen up to and
including its own arrival position, across all keys; it stands in for a
processing-time clock and makes these jobs reproducible from the stored
feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.arrival import keyed_lag, keyed_running, with_arrival_clock
from eventide.operators.chains import with_chain_start
from eventide.operators.statemachines import OrderTimeout, ordered_scan
from eventide.sinks.files import through_branches
from eventide.sources.tables import read_table

PERIOD_MS = 10_000
RISE_MS = 1_000
PAY_WAIT_MS = 5_000


def anchored_periods(rows: DataFrame, period_ms: int) -> DataFrame:
    """``(id, start_ms, count)`` per period, from ``n`` rows at each ``clock`` value of a sensor.

    Period starts are the greedy chain over a sensor's distinct clock values
    (see :mod:`eventide.operators.chains`).
    """
    per_value = rows.groupBy("id", "clock").agg(F.sum("n").alias("n"))
    return (with_chain_start(per_value, ["id"], "clock", period_ms, "start_ms")
            .groupBy("id", "start_ms").agg(F.sum("n").alias("count")))


def anchored_counts(readings: DataFrame, period_ms: int = PERIOD_MS) -> DataFrame:
    """Rows per sensor and period, each period opened by the first row after the last one closed."""
    clocked = with_arrival_clock(readings.select("id", "timestamp", "seq"), "timestamp")
    return (anchored_periods(clocked.withColumn("n", F.lit(1)), period_ms)
            .select("id", (F.col("start_ms") + period_ms).alias("end_ms"), "count"))


def anchored_window_count(spark: SparkSession, base_dir: str, period_ms: int = PERIOD_MS) -> DataFrame:
    """Per sensor, rows per period opened by the first row after the last
    period closed, each ``period_ms`` long on the arrival clock."""
    return anchored_counts(read_table(spark, base_dir, "sensor_readings"), period_ms)


def rising_alerts(readings: DataFrame, duration_ms: int = RISE_MS) -> DataFrame:
    """Alerts of sensors that rise for ``duration_ms`` without a fall.

    A fall (or a previous value of 0.0) cancels any timer, so cancels cut a
    sensor's readings into segments.  Inside a segment the timers are set by
    the greedy chain over the clocks of its rises (the first rise, then the
    first rise more than ``duration`` after the last setter), and a timer
    fires exactly when the next segment starts after it, or no segment
    follows.
    """
    r = readings.select("id", "timestamp", "temperature", "seq")
    clocked = with_arrival_clock(r, "timestamp").where(F.col("temperature").isNotNull())
    x = keyed_lag(clocked, ["id"], ["seq"], "seq", F.col("temperature"), 1, prefix="_prev")
    prev = F.coalesce(F.col("_prev1"), F.lit(0.0))
    x = (x.withColumn("_cancel", (prev == 0.0) | (F.col("temperature") < prev))
         .withColumn("_rise", (prev != 0.0) & (F.col("temperature") > prev)))
    x = keyed_running(x, ["id"], ["seq"], [("_seg", "sum", F.col("_cancel").cast("long"))])
    segs = x.groupBy("id", "_seg").agg(F.min("clock").alias("_from"))
    ends = segs.select("id", (F.col("_seg") - 1).alias("_seg"), F.col("_from").alias("_end"))
    rises = x.where("_rise").select("id", "_seg", "clock")
    setters = (with_chain_start(rises.distinct(), ["id", "_seg"], "clock", duration_ms)
               .where(F.col("clock") == F.col("chain_start")).drop("chain_start"))
    due = (setters.join(ends, ["id", "_seg"], "left")
           .withColumn("alert_ms", F.col("clock") + duration_ms))
    return (due.where(F.col("_end").isNull() | (F.col("_end") > F.col("alert_ms")))
            .select("id", "alert_ms"))


def rising_alert(spark: SparkSession, base_dir: str, duration_ms: int = RISE_MS) -> DataFrame:
    """Alerts when a sensor keeps rising for ``duration_ms`` of arrival clock
    with no fall in between."""
    return rising_alerts(read_table(spark, base_dir, "sensor_readings"), duration_ms)


def order_timeouts(orders: DataFrame, wait_ms: int = PAY_WAIT_MS) -> DataFrame:
    """Payments and timeouts from one state machine per order.

    An order has a handful of events, so each is read in order by one task;
    the task holds one batch and one order's state.
    """
    clocked = with_arrival_clock(orders, "event_time")
    return ordered_scan(clocked, ["order_id"], ["seq"], lambda k: OrderTimeout(k, wait_ms),
                        "order_id string, status string, at_ms long",
                        columns=["clock", "event_type", "event_time"])


def order_timeout_state(spark: SparkSession, base_dir: str, wait_ms: int = PAY_WAIT_MS) -> DataFrame:
    """Payments (main output) and timeouts (side output) from per-order state
    with a payment timer, written to a folder each."""
    return through_branches(order_timeouts(read_table(spark, base_dir, "order_events"), wait_ms),
                            "status", "order_timeout_state")

"""Jobs with live state and one timer per key, and reminders, on a stream.

Timers run on the arrival clock, the largest time seen so far across all keys.
Each micro-batch is a bounded computation: it starts from the state stored by
the batch before, reads every key's rows in arrival order, fires all timers
that the clock has passed -- also those of keys without a new row -- and stores
the state under its own batch id.  A batch that runs again after a failure
starts from the same state and replaces its own output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.arrival import with_arrival_clock
from eventide.operators.statemachines import KeyMachine, OrderTimeout, RisingAlert, ordered_scan
from eventide.streaming.jobs import write_batch
from eventide.streaming.snapshots import Snapshots

PAY_WAIT_MS = 5_000
RISE_MS = 1_000


class LiveKey(KeyMachine):
    """A key's machine that starts from its stored state and stores it again."""

    def __init__(self, machine: KeyMachine, names: list[str], clock: int | None) -> None:
        self.machine, self.clock = machine, clock
        self.blank = dict.fromkeys([*names, "timer", "held"]) | {"open": False}

    def row(self, r) -> list[dict]:
        if r["carried"]:
            self.machine.restore(r["timer"], r["held"])
            return []
        return [self.blank | found for found in self.machine.row(r)]

    def finish(self) -> list[dict]:
        timer, _ = self.machine.stored()
        out = []
        if timer is not None and self.clock is not None and self.clock > timer:
            out = [self.blank | found for found in self.machine.finish()]
        timer, held = self.machine.stored()
        if timer is None and held is None:
            return out
        return [*out, self.blank | self.machine.named() | {"timer": timer, "held": held, "open": True}]


def timer_stream(events: DataFrame, key: str, time_ms: str, columns: list[str],
                 machine: Callable[[tuple], KeyMachine], schema: str, out_dir: str, state_dir: str,
                 checkpoint: str, split_by: str | None = None):
    """Run ``machine`` per ``key`` and write its results to ``out_dir``.

    With ``split_by``, each value of that result column has a folder of its own
    below ``out_dir``.
    """
    names = [field.split()[0] for field in schema.split(", ")]
    states = Snapshots(state_dir, state_schema(key, dict(events.dtypes)[key]))

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = states.read(spark, batch_id - 1)
        reached = before.agg(F.max("clock")).first()[0]
        clocked = with_arrival_clock(batch, time_ms).select(
            key, "seq", *columns, F.greatest("clock", F.lit(reached).cast("long")).alias("clock"),
            F.lit(False).alias("carried"))
        clock = batch.agg(F.greatest(F.max(time_ms), F.lit(reached).cast("long"))).first()[0]
        rows = clocked.unionByName(before.where("timer is not null or held is not null").select(
            key, F.lit(-1).cast("long").alias("seq"), F.lit(True).alias("carried"), "timer", "held"),
            allowMissingColumns=True)
        found = ordered_scan(rows, [key], ["seq"], lambda k: LiveKey(machine(k), names, clock),
                             f"{schema}, timer long, held string, open boolean",
                             [*columns, "clock", "carried", "timer", "held"]).persist()
        try:
            results = found.where("not open").select(*names)
            for value in [None] if split_by is None else [r[0] for r in results.select(split_by).distinct().collect()]:
                part = results if value is None else results.where(F.col(split_by) == value)
                write_batch(part, out_dir if value is None else f"{out_dir}/{value}", batch_id)
            states.write(found.where("open").select(key, "timer", "held", F.lit(None).cast("long").alias("clock"))
                         .unionByName(spark.createDataFrame([(clock,)], "clock long"), allowMissingColumns=True),
                         batch_id)
        finally:
            found.unpersist()

    return events.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)


def state_schema(key: str, kind: str) -> str:
    """Stored rows: one per key, and one that holds the clock."""
    return f"{key} {kind}, timer long, held string, clock long"


def remaining(spark: SparkSession, state_dir: str, key: str, kind: str,
              machine: Callable[[tuple], KeyMachine], schema: str) -> DataFrame:
    """What the timers still open at the end of the feed report."""
    rows = (Snapshots(state_dir, state_schema(key, kind)).latest(spark).where("timer is not null")
            .select(key, F.lit(-1).cast("long").alias("seq"), F.lit(True).alias("carried"), "timer", "held"))
    names = [field.split()[0] for field in schema.split(", ")]
    return (ordered_scan(rows, [key], ["seq"], lambda k: LiveKey(machine(k), names, 1 << 62),
                         f"{schema}, timer long, held string, open boolean", ["carried", "timer", "held"])
            .where("not open").select(*names))


ORDER_SCHEMA = "order_id string, status string, at_ms long"
ALERT_SCHEMA = "id string, alert_ms long"


def order_machine(key: tuple) -> KeyMachine:
    return OrderTimeout(key, PAY_WAIT_MS)


def rising_machine(key: tuple) -> KeyMachine:
    return RisingAlert(key, RISE_MS)


def order_state_stream(orders: DataFrame, out_dir: str, state_dir: str, checkpoint: str):
    """Payments and timeouts as they happen, below ``out_dir`` in a folder each."""
    return timer_stream(orders, "order_id", "event_time", ["event_type", "event_time"], order_machine,
                        ORDER_SCHEMA, out_dir, state_dir, checkpoint, split_by="status")


def rising_alert_stream(readings: DataFrame, out_dir: str, state_dir: str, checkpoint: str):
    """Alerts of sensors whose temperature keeps rising for a second."""
    return timer_stream(readings, "id", "timestamp", ["temperature"], rising_machine,
                        ALERT_SCHEMA, out_dir, state_dir, checkpoint)


def reminders_stream(readings: DataFrame, after_ms: int = 10_000, delay_ms: int = 10_000) -> DataFrame:
    """One reminder per sensor and due time, given out once the watermark (the
    largest time seen less ``delay_ms``) has passed it.

    A reminder is a group of the readings that set it, so equal ones are one,
    and Spark closes the group when the watermark reaches its time.
    """
    due = F.timestamp_millis(F.col("timestamp") + after_ms)
    return (readings.select("id", due.alias("due"))
            .withWatermark("due", f"{after_ms + delay_ms} milliseconds")
            .groupBy("id", "due").count().select("id", F.unix_millis("due").alias("due_ms")))

"""Running totals per sensor on a live feed, and the changes of its mean.

Each sensor's totals are one small value of a stateful operator, so a batch
touches only the sensors that sent something.  The totals can start from those
of a history that was processed before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from eventide.functions.udfs import exact_part, other_part, whole_sum
from eventide.operators.arrival import keyed_running
from eventide.streaming.gate import ROCKSDB

# ``total`` + ``rest`` is the sum in twice the precision of a double.
TOTALS = "first_ms long, total double, rest double, least double, count long"
RUNNING = "seq long, id string, first_ms long, sum_temp double, min_temp double"
CHANGES = "seq long, is_add boolean, id string, avg_temp double"


def split(value: np.longdouble) -> tuple[float, float]:
    """A sum as the nearest double and what that leaves out."""
    total = float(value)
    rest = float(value - np.longdouble(total))
    return total, rest if np.isfinite(rest) else 0.0


class Totals(StatefulProcessor):
    """First time, sum, minimum and number of the temperatures of one sensor."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("totals", TOTALS)

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        row = initialState.iloc[0]
        self.state.update((int(row["first_ms"]), *(None if pd.isna(row[c]) else float(row[c])
                                                   for c in ("total", "rest", "least")), int(row["count"])))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows)).sort_values("seq", kind="stable")
        first, total, rest, least, count = self.state.get() or (int(batch["timestamp"].iloc[0]), None, None, None, 0)
        values = batch["temperature"].to_numpy(dtype=float, na_value=np.nan)
        known = ~np.isnan(values)
        counts = count + np.cumsum(known)
        start = np.longdouble(total or 0.0) + np.longdouble(rest or 0.0)
        sums = start + np.cumsum(np.where(known, values, 0.0).astype(np.longdouble))
        lows = np.fmin.accumulate(np.append(np.nan if least is None else least, values))[1:]
        last = counts[-1] > 0
        self.state.update((first, *(split(sums[-1]) if last else (None, None)),
                           float(lows[-1]) if last else None, int(counts[-1])))
        yield self.results(key[0], first, batch["seq"].to_numpy(), known, sums, lows, counts,
                           None if not count else float(start / count))

    def results(self, sensor, first, seqs, known, sums, lows, counts, mean) -> pd.DataFrame:
        some = counts > 0
        return pd.DataFrame({"seq": seqs, "id": sensor, "first_ms": first,
                             "sum_temp": np.where(some, sums.astype(float), np.nan), "min_temp": lows})

    def close(self) -> None:
        pass


class MeanChanges(Totals):
    """Takes back a sensor's mean and gives the new one whenever it changes."""

    def results(self, sensor, first, seqs, known, sums, lows, counts, mean) -> pd.DataFrame:
        means = (sums[known] / counts[known]).astype(float)
        before = np.append(np.nan if mean is None else mean, means)[:-1]
        changed = means != before
        seqs, means, before = seqs[known][changed], means[changed], before[changed]
        found = pd.DataFrame({"seq": np.repeat(seqs, 2), "is_add": np.tile([False, True], len(seqs)), "id": sensor,
                              "avg_temp": np.stack([before, means], axis=1).ravel()})
        return found[found["avg_temp"].notna()]


def totals_of(readings: DataFrame) -> DataFrame:
    """The totals of a history of readings, one row per sensor, for a stream to start from."""
    temperature = F.col("temperature")
    return readings.groupBy("id").agg(
        F.min(F.struct("seq", "timestamp"))["timestamp"].alias("first_ms"),
        whole_sum(F.sum(exact_part(temperature)), F.sum(other_part(temperature))).alias("total"),
        F.lit(0.0).alias("rest"), F.min("temperature").alias("least"), F.count("temperature").alias("count"))


def running_results(history: DataFrame) -> DataFrame:
    """``RUNNING`` for the rows of a history, as the stream gives it for the rows that follow."""
    rows = keyed_running(history, ["id"], ["seq"], [
        ("first_ms", "first", F.col("timestamp")), ("_sum", "sum", exact_part(F.col("temperature"))),
        ("_other", "sum", other_part(F.col("temperature"))), ("min_temp", "min", F.col("temperature"))])
    return rows.select("seq", "id", "first_ms", whole_sum(F.col("_sum"), F.col("_other")).alias("sum_temp"), "min_temp")


def _running(readings: DataFrame, processor: Totals, schema: str, history: DataFrame | None) -> DataFrame:
    readings.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    start = None if history is None else history.groupBy("id")
    return readings.select("id", "seq", "timestamp", "temperature").groupBy("id").transformWithStateInPandas(
        statefulProcessor=processor, outputStructType=schema, outputMode="append", timeMode="None", initialState=start)


def running_results_stream(readings: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """``RUNNING``: one row per reading with its sensor's first time, sum and minimum so far.

    ``history`` holds the totals (:func:`totals_of`) of the rows before the
    stream.  Sums and minima are null while all temperatures are; readings of a
    sensor count in the order of ``seq``.
    """
    return _running(readings, Totals(), RUNNING, history)


def aggregate_changelog_stream(readings: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """``CHANGES``: what each reading changes about its sensor's mean temperature.

    The first reading adds a mean; later ones take back the last mean and add
    the new one, unless it stays the same.
    """
    return _running(readings, MeanChanges(), CHANGES, history)


def apply_changes(changes: DataFrame) -> DataFrame:
    """``(id, avg_temp)``: the result table once all ``changes`` are applied in order.

    Of equal positions, which copies of a reading share, the change to the mean
    that no other change takes back is the last.
    """
    signed = changes.groupBy("id", "avg_temp").agg(
        F.sum(F.when(F.col("is_add"), 1).otherwise(-1)).alias("times"), F.max("seq").alias("seq"))
    return signed.where("times > 0").groupBy("id").agg(F.max_by("avg_temp", "seq").alias("avg_temp"))

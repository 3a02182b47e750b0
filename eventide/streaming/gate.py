"""The reading gate on two live feeds.

Switch commands and readings of a sensor meet in one stateful operator.  A
reading waits until the watermark has passed it: from then on no command that
could still open or close its gate can arrive in time.

Readings far outnumber commands.  So a sensor's readings are shared out among
several groups, each of which gets all of its commands, and a busy sensor takes
many tasks.  A group holds many sensors and handles them in one call.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from eventide.streaming.jobs import inclusive_delay

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
RESULT = "seq long, id string, timestamp long, temperature double"
READING = ["seq", "id", "timestamp", "temperature"]
# A checkpoint belongs to these numbers.
SENSOR_GROUPS = 64
SHARES = 8
# At equal times opens come first, then readings, then closes.
OPENS, READS, CLOSES = range(3)


def place(times: pd.Series, kind: int) -> pd.Series:
    """Where a move or reading stands in the order that decides about gates."""
    return 3 * times + kind


def gate_moves(switches: pd.DataFrame) -> pd.DataFrame:
    """The moves of the gates: each switch opens one and later closes it."""
    ends = switches["timestamp"] + switches["duration_ms"]
    return pd.concat([pd.DataFrame({"id": switches["id"], "place": place(at, kind), "open": kind == OPENS})
                      for at, kind in ((switches["timestamp"], OPENS), (ends, CLOSES))])


def passing(readings: pd.DataFrame, moves: pd.DataFrame) -> pd.DataFrame:
    """The readings whose sensor's last move before them opened the gate; ``moves`` are sorted."""
    placed = readings.assign(place=place(readings["timestamp"], READS)).sort_values("place")
    return placed[pd.merge_asof(placed, moves, on="place", by="id")["open"].eq(True).to_numpy()][READING]


def still_needed(moves: pd.DataFrame, watermark: int) -> pd.DataFrame:
    """The sorted ``moves`` that can decide about readings after ``watermark``:
    those to come, and the last one of each gate that is open."""
    past = moves["place"] <= place(watermark, CLOSES)
    last = moves[past].drop_duplicates("id", keep="last")
    return pd.concat([last[last["open"]], moves[~past]])


def packed(frame: pd.DataFrame) -> bytes:
    table = pa.Table.from_pandas(frame, preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def unpacked(data: bytes) -> pd.DataFrame:
    return pa.ipc.open_stream(data).read_all().to_pandas()


def keep_gates(_: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """The readings of one group that are final and pass; the others wait in ``state``."""
    waiting, moves = ([unpacked(bytes(part))] if part else [] for part in (state.get if state.exists else (None, None)))
    if not state.hasTimedOut:
        for frame in frames:
            waiting.append(frame.loc[~frame["switch"], READING])
            moves.append(gate_moves(frame[frame["switch"]]))
    readings = pd.concat([w for w in waiting if len(w)] or [pd.DataFrame(columns=READING)])
    gates = [m for m in moves if len(m)]
    watermark = state.getCurrentWatermarkMs()
    final = readings["timestamp"] <= watermark
    rest, moves = readings[~final], None
    if gates:
        moves = pd.concat(gates).sort_values("place")
        if final.any():
            yield passing(readings[final], moves)
        moves = still_needed(moves, watermark)
    # Once all gates have closed, nothing of them needs to be kept.
    due = rest["timestamp"].min() if len(rest) else moves["place"].max() // 3 if moves is not None and len(moves) else None
    if due is not None:
        state.update(tuple(packed(f) if f is not None and len(f) else None for f in (rest, moves)))
        state.setTimeoutTimestamp(max(int(due) - 1, watermark, 1))
    elif state.exists:
        state.remove()


def control_gate_stream(readings: DataFrame, switches: DataFrame, delay_ms: int = 600_000) -> DataFrame:
    """The readings that arrive while their sensor's gate is open, from two live feeds.

    Gates follow the rules of :func:`eventide.plans.patterns.gate`.  Readings and
    commands up to and including ``delay_ms`` late take part; later ones may be
    lost.  Switches the session to a state store that keeps waiting readings on disk.
    """
    readings.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    group = F.pmod(F.xxhash64("id"), F.lit(SENSOR_GROUPS)) * SHARES

    def timed(feed: DataFrame) -> DataFrame:
        return (feed.withColumn("at", F.timestamp_millis("timestamp"))
                .withWatermark("at", inclusive_delay(delay_ms)))

    rows = readings.select((group + F.pmod(F.xxhash64("seq"), F.lit(SHARES))).alias("_group"), *READING,
                           F.lit(0).cast("long").alias("duration_ms"), F.lit(False).alias("switch"))
    shares = F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1)))
    moves = switches.where("duration_ms is not null").select("*", shares.alias("_share")).select(
        (group + F.col("_share")).alias("_group"), "seq", "id", F.col("ts").alias("timestamp"),
        F.lit(None).cast("double").alias("temperature"), "duration_ms", F.lit(True).alias("switch"))
    return timed(rows).union(timed(moves)).groupBy("_group").applyInPandasWithState(
        keep_gates, RESULT, "waiting binary, moves binary", "append", GroupStateTimeout.EventTimeTimeout)

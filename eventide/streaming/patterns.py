"""Event patterns on watermarked streams: consecutive failed logins and the
create-then-pay order timeout.

Rows reach a stateful operator in micro-batches, not in time order.  Each
key therefore keeps its rows until the watermark passes them; a row whose
time is below the watermark can no longer be preceded by an on-time row,
so it is *final* and is fed, in (event time, seq) order, to the pattern.
State per key is the rows not yet final (bounded by the key's rate times the
allowed delay) and the few final rows that a match could still begin with;
a timer drops those once they are too old, so an idle key keeps no state.
Keys are held in groups, as most have a row or two per batch: a call for each
key would cost far more than its rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from eventide.streaming.jobs import inclusive_delay

# What a pattern does with a key's final rows: from the rows it kept, the new
# final rows and the watermark to its results and the rows it keeps.
Advance = Callable[[list[tuple], list[tuple], int], tuple[list[tuple], list[tuple]]]
# A checkpoint belongs to this number.
KEY_GROUPS = 1024


def keyed_pattern(events: DataFrame, key: str, columns: list[str], delay_ms: int, keep_ms: int,
                  advance: Advance, schema: str) -> DataFrame:
    """Run ``advance`` over each key's rows in event-time order.

    ``columns`` starts with the event time in milliseconds and the arrival
    position.  Rows up to and including ``delay_ms`` late take part.  Kept rows
    are looked at again ``keep_ms`` after the latest of them.
    """
    group = F.pmod(F.xxhash64(key), F.lit(KEY_GROUPS)).alias("_group")
    # The key comes last, so ``advance`` finds the columns at their own places.
    columns = [*columns, key]
    source = (events.withColumn("_time", F.timestamp_millis(columns[0]))
              .withWatermark("_time", inclusive_delay(delay_ms)).select(group, *columns, "_time"))
    kinds = dict(source.dtypes)
    row = "array<struct<" + ", ".join(f"{c}: {kinds[c]}" for c in columns) + ">>"
    names = [field.split()[0] for field in schema.split(", ")]

    def step(_: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        waiting, kept = ([[tuple(r) for r in rows] for rows in state.get] if state.exists else [[], []])
        if not state.hasTimedOut:
            for frame in frames:
                values = frame[columns].astype(object)
                waiting += [tuple(r) for r in values.where(values.notna(), None).values.tolist()]
        watermark = state.getCurrentWatermarkMs()
        by_key = defaultdict(lambda: ([], []))
        for r in kept:
            by_key[r[-1]][0].append(r)
        for r in sorted((r for r in waiting if r[0] < watermark), key=lambda r: r[:2]):
            by_key[r[-1]][1].append(r)
        waiting = [r for r in waiting if r[0] >= watermark]
        found, kept, due = [], [], [r[0] for r in waiting]
        for own, (before, final) in by_key.items():
            results, rest = advance(before, final, watermark)
            found += [(own, *r) for r in results]
            if rest:
                kept += rest
                due.append(rest[-1][0] + keep_ms - 1)
        if due:
            state.update((waiting, kept))
            state.setTimeoutTimestamp(max(min(due), watermark + 1))
        elif state.exists:
            state.remove()
        if found:
            yield pd.DataFrame.from_records(found, columns=names)

    return source.groupBy("_group").applyInPandasWithState(
        step, schema, f"waiting {row}, kept {row}", "append", GroupStateTimeout.EventTimeTimeout)


def failures_stream(logins: DataFrame, delay_ms: int = 10_000, span_ms: int = 10_000) -> DataFrame:
    """Three adjacent 'fail' rows of a user spanning less than ``span_ms``."""
    def advance(kept: list[tuple], final: list[tuple], watermark: int) -> tuple[list[tuple], list[tuple]]:
        rows = kept + final
        found = [(a[1], a[0], c[0], a[3], b[3], c[3]) for a, b, c in zip(rows, rows[1:], rows[2:])
                 if a[2] == b[2] == c[2] == "fail" and c[0] - a[0] < span_ms]
        # No row to come is older than the watermark.
        return found, [r for r in rows[-2:] if r[0] + span_ms > watermark]

    return keyed_pattern(logins, "user_id", ["event_time", "seq", "event_type", "ip"], delay_ms, span_ms, advance,
                         "user_id string, first_seq long, first_ms long, last_ms long, "
                         "ip1 string, ip2 string, ip3 string")


def order_timeouts_stream(orders: DataFrame, delay_ms: int = 10_000, within_ms: int = 5_000) -> DataFrame:
    """Per create: 'paid' when the order's next row is a 'pay' less than
    ``within_ms`` later, nothing for another event in time, 'timeout' at
    create + ``within_ms`` otherwise."""
    def advance(kept: list[tuple], final: list[tuple], watermark: int) -> tuple[list[tuple], list[tuple]]:
        found = []
        for row in final:
            for create in kept:
                if row[0] - create[0] >= within_ms:
                    found.append((create[1], "timeout", create[0] + within_ms))
                elif row[2] == "pay":
                    found.append((create[1], "paid", row[0]))
            kept = [row] if row[2] == "create" else []
        if kept and watermark >= kept[0][0] + within_ms:
            found.append((kept[0][1], "timeout", kept[0][0] + within_ms))
            kept = []
        return found, kept

    return keyed_pattern(orders, "order_id", ["event_time", "seq", "event_type"], delay_ms, within_ms, advance,
                         "order_id string, create_seq long, status string, at_ms long")

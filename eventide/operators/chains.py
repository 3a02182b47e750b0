"""Greedy chains over a rising value.

Several timer rules reduce to the same chain: within a group the first value
starts the chain, and each next element is the first value greater than the
current one plus a gap (a period opened by the first row after the previous
period ended; a timer set by the first rise after the previous timer fired).

Each element depends on the one before, yet a group is not read in one go.  Its
values are cut into spans of ``SPAN_GAPS`` gaps, and three steps follow:

1. each span finds, for every value at which a chain may enter it, the last
   element before the chain leaves.  A chain enters within one gap of the span's
   first value, and most of these chains soon meet, so few ways through remain;
2. the ways through a group are linked in order, which tells each span the
   element that it starts from;
3. each span marks its own elements.

The first and last step run on all spans at once, also on those of one hot group.
A task holds one span: at most ``SPAN_GAPS`` times the gap values, as they differ.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPAN_GAPS = 100


def with_chain_start(df: DataFrame, groups: Sequence[str], value: str, gap: int,
                     out_col: str = "chain_start") -> DataFrame:
    """Add the latest chain element at or before each row's ``value``.

    ``df`` holds each value (a long) of a group once and no null values; a row
    whose ``out_col`` equals its value is itself an element.
    """
    groups = list(groups)
    span = [*groups, "_span"]
    width = SPAN_GAPS * max(gap, 1)
    rows = df.withColumn("_span", F.col(value) - F.pmod(F.col(value), F.lit(width)))
    keys = ", ".join(f"`{name}` {kind}" for name, kind in rows.select(*span).dtypes)

    def ways(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, span):
            entry, last, first = ways_through(group_starts(table, span), numbers(table, value), gap)
            yield from (table.select(span).take(entry)
                        .append_column("_upto", pa.array(numbers(table, value)[entry]))
                        .append_column("_leaves", pa.array(numbers(table, value)[last]))
                        .append_column("_first", pa.array(first)).to_batches())

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([*held, batch])
            begins, leaves = group_starts(table, groups), numbers(table, "_leaves")
            latest = latest_elements(begins, numbers(table, "_upto"), leaves, gap)
            entered = np.flatnonzero(table["_first"].to_numpy() & ~begins)
            yield from (table.select(span).take(entered)
                        .append_column(value, pa.array(leaves[latest[entered - 1]])).to_batches())
            # The element reached so far stands before the next batch.
            held = table.slice(int(latest[-1]), 1).combine_chunks().to_batches()

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, span):
            values = numbers(table, value)
            found = values[latest_elements(group_starts(table, span), values, values, gap)]
            own = table.append_column(out_col, pa.array(found)).filter(table["_own"])
            yield from own.drop_columns(["_span", "_own"]).to_batches()

    through = (rows.select(*span, value).repartition(*span).sortWithinPartitions(*span, value)
               .mapInArrow(ways, f"{keys}, _upto long, _leaves long, _first boolean"))
    # One row per span that a chain reaches from before: the element it starts from.
    starts = (through.repartition(*groups).sortWithinPartitions(*groups, "_upto")
              .mapInArrow(link, f"{keys}, `{value}` long"))
    fields = ", ".join(f"`{name}` {kind}" for name, kind in df.dtypes)
    return (rows.withColumn("_own", F.lit(True))
            .unionByName(starts.withColumn("_own", F.lit(False)), allowMissingColumns=True)
            .repartition(*span).sortWithinPartitions(*span, value)
            .mapInArrow(mark, f"{fields}, `{out_col}` long"))


def numbers(table: pa.Table, name: str) -> np.ndarray:
    return table[name].to_numpy().astype(np.int64, copy=False)


def group_starts(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Whether each row of a sorted table begins a new group (null is a key like any other)."""
    found = table.select(list(keys)).to_pandas()
    before = found.shift(1)
    begins = ~((found == before) | (found.isna() & before.isna())).all(axis=1).to_numpy()
    begins[:1] = True
    return begins


def whole_groups(batches: Iterable[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.Table]:
    """Sorted batches, cut anew so that no group is split."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        tail = [held[-1].slice(held[-1].num_rows - 1)] if held else []
        begins = np.flatnonzero(group_starts(pa.Table.from_batches([*tail, batch]), keys)[len(tail):])
        if len(begins):
            cut = int(begins[-1])
            if held or cut:
                yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = [batch.slice(cut)]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def successors(begins: np.ndarray, values: np.ndarray, leaves: np.ndarray, gap: int) -> np.ndarray:
    """For each row the first row of its group with a value above ``leaves`` plus ``gap``, or -1."""
    n = len(values)
    group = np.cumsum(begins)
    order = np.lexsort((np.repeat([1, 0], n), np.concatenate([values, leaves + gap + 1]), np.tile(group, 2)))
    is_row = order < n
    found = np.empty(n, dtype=np.int64)
    found[order[~is_row] - n] = np.cumsum(is_row)[~is_row]
    same = found < n
    same[same] = group[found[same]] == group[same]
    found[~same] = -1
    return found


def latest_elements(begins: np.ndarray, values: np.ndarray, leaves: np.ndarray, gap: int) -> np.ndarray:
    """The latest element at or before each row, for chains that start at each group's first row."""
    following = successors(begins, values, leaves, gap)
    element = np.zeros(len(values), dtype=bool)
    current = np.flatnonzero(begins)
    while current.size:
        element[current] = True
        current = following[current]
        current = current[current >= 0]
    return np.maximum.accumulate(np.where(element, np.arange(len(values)), -1))


def ways_through(begins: np.ndarray, values: np.ndarray, gap: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ways through each group: last row to enter by, last element, and whether it is the group's first way.

    Neighbouring rows from which a chain ends in the same element are one way.
    """
    rows = np.arange(len(values))
    last = successors(begins, values, values, gap)
    last = np.where(last < 0, rows, last)
    while not np.array_equal(last, last[last]):
        last = last[last]
    start = np.maximum.accumulate(np.where(begins, rows, 0))
    # A chain comes from below the group, so it enters at the latest at the first value a gap above its start.
    entry = np.flatnonzero(begins | (np.roll(values, 1) < values[start] + gap))
    ends = np.append((start[entry][1:] != start[entry][:-1]) | (last[entry][1:] != last[entry][:-1]), True)
    way = entry[ends]
    first = np.append(True, start[way][1:] != start[way][:-1])
    return way, last[way], first

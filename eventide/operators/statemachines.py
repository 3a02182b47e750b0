"""Keyed state machines with timers, run as ordered scans.

Some operators decide each row from the outcome of the previous timer
(a period opened by the first row after the last one closed, a timer that
only a new rise may set).  They are evaluated by hash-partitioning on the
key, sorting each partition by (key, order) and walking the rows through
Arrow batches with the key's state carried from batch to batch.  Memory
per task is one batch plus O(1) state per key, whatever a key's size.

Timers follow the arrival clock: a timer due at ``d`` fires just before the
key's first later row whose clock exceeds ``d``, or at the end of input.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame


class KeyMachine:
    """One key's state machine: ``row`` consumes a row (a dict of the
    selected columns) and ``finish`` flushes pending timers.  Both return a
    list of output rows (dicts)."""

    def row(self, r: dict) -> list[dict]:
        raise NotImplementedError

    def finish(self) -> list[dict]:
        return []


class _RowView:
    """Read-only view of row ``i`` of a batch's column lists (no per-row
    dict is built)."""

    __slots__ = ("cols", "i")

    def __getitem__(self, name):
        return self.cols[name][self.i]


def ordered_scan(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str],
                 make_machine: Callable[[tuple], KeyMachine], schema: str,
                 columns: Sequence[str] | None = None) -> DataFrame:
    """Run ``make_machine(key)`` over each key's rows in ``order_cols`` order."""
    keys, order_cols = list(keys), list(order_cols)
    cols = list(columns) if columns else list(df.columns)
    needed = list(dict.fromkeys([*keys, *order_cols, *cols]))
    ordered = (df.select(*needed).repartition(*keys)
               .sortWithinPartitions(*keys, *order_cols))
    out_cols = [f.split()[0] for f in schema.split(",")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = None
        machine = None
        view = _RowView()
        for batch in batches:
            out: list[dict] = []
            key_lists = [batch[k].tolist() for k in keys]
            view.cols = {c: batch[c].tolist() for c in cols}
            for i in range(len(batch)):
                key = tuple(kl[i] for kl in key_lists)
                if key != current:
                    if machine is not None:
                        out.extend(machine.finish())
                    current, machine = key, make_machine(key)
                view.i = i
                out.extend(machine.row(view))
            if out:
                yield pd.DataFrame.from_records(out, columns=out_cols)
        if machine is not None:
            tail = machine.finish()
            if tail:
                yield pd.DataFrame.from_records(tail, columns=out_cols)

    return ordered.mapInPandas(run, schema)


class RisingAlert(KeyMachine):
    """A rise with no timer set starts one at clock + ``duration``; a fall,
    or a previous value of 0.0, cancels it; an equal value changes nothing.
    A timer that fires emits an alert at its due time."""

    def __init__(self, key: tuple, duration_ms: int):
        self.key, self.duration = key[0], duration_ms
        self.previous, self.timer = 0.0, None

    def named(self) -> dict:
        return {"id": self.key}

    def stored(self) -> tuple[int | None, str | None]:
        return self.timer, None if self.previous == 0.0 else repr(float(self.previous))

    def restore(self, timer: int | None, held: str | None) -> None:
        self.timer, self.previous = whole(timer), float(held or 0.0)

    def row(self, r):
        out = []
        if self.timer is not None and r["clock"] > self.timer:
            out = self.finish()
        value = r["temperature"]
        if value is None or value != value:
            return out
        if self.previous == 0.0 or value < self.previous:
            self.timer = None
        elif value > self.previous and self.timer is None:
            self.timer = int(r["clock"]) + self.duration
        self.previous = value
        return out

    def finish(self):
        due, self.timer = self.timer, None
        return [] if due is None else [{"id": self.key, "alert_ms": due}]


def whole(number) -> int | None:
    """A number of a column that may hold nulls."""
    return None if number is None or number != number else int(number)


class OrderTimeout(KeyMachine):
    """A 'create' on empty state is stored and sets a timer at its time +
    ``wait``; any other event is stored and reported as paid at its time; a
    timer reports a timeout if the state still holds the create, then
    empties the state."""

    def __init__(self, key: tuple, wait_ms: int):
        self.key, self.wait = key[0], wait_ms
        self.state = None
        self.timer = None

    def named(self) -> dict:
        return {"order_id": self.key}

    def stored(self) -> tuple[int | None, str | None]:
        return self.timer, self.state

    def restore(self, timer: int | None, held: str | None) -> None:
        self.timer, self.state = whole(timer), held

    def _fire(self, out):
        if self.state == "create":
            out.append({"order_id": self.key, "status": "timeout", "at_ms": self.timer})
        self.state, self.timer = None, None

    def row(self, r):
        out = []
        if self.timer is not None and r["clock"] > self.timer:
            self._fire(out)
        if r["event_type"] == "create":
            if self.state is None:
                self.state, self.timer = "create", int(r["event_time"]) + self.wait
        else:
            self.state = r["event_type"]
            out.append({"order_id": self.key, "status": "paid", "at_ms": int(r["event_time"])})
        return out

    def finish(self):
        out = []
        if self.timer is not None:
            self._fire(out)
        return out


class Standings(KeyMachine):
    """A window's top ``n`` at the start of each block, from the best items of the
    blocks before; an item's later count replaces its earlier one."""

    def __init__(self, window_end_ms: int, n: int, block: str):
        self.window_end_ms, self.n, self.name = window_end_ms, n, block
        self.block: int | None = None
        self.best: dict[int, int] = {}

    def row(self, r):
        out = []
        if r[self.name] != self.block:
            self.block = r[self.name]
            top = sorted(self.best.items(), key=lambda e: (-e[1], e[0]))[:self.n]
            self.best = dict(top)
            out = [{"window_end_ms": self.window_end_ms, self.name: self.block,
                    "top": [{"c": count, "item": item} for item, count in top]}]
        self.best[r["item_id"]] = r["c"]
        return out


class TopNChanges(KeyMachine):
    """Counts a group's items view by view, keeps the top ``n`` and reports an
    add message for every rank whose (item, count) changes.  The row with a
    ``top`` gives the ranking that held before the group's first view."""

    def __init__(self, key: tuple, n: int, key_names: tuple[str, ...]):
        self.key = dict(zip(key_names, key))
        self.n = n
        self.counts: dict[int, int] = {}
        self.top: list[tuple[int, int]] = []   # (-count, item), best first

    def row(self, r):
        if r["top"] is not None:
            self.top = [(-e["c"], e["item"]) for e in r["top"]]
            return []
        item = r["item_id"]
        count = self.counts[item] = self.counts.get(item, r["enter"]) + 1
        top = self.top
        # An item that is ranked already has grown, so it is not behind the last.
        if len(top) == self.n and (-count, item) > top[-1]:
            return []
        new = sorted([e for e in top if e[1] != item] + [(-count, item)])[: self.n]
        out = []
        for rank, entry in enumerate(new, start=1):
            if rank > len(top) or top[rank - 1] != entry:
                out.append(dict(self.key, rank=rank, item_id=entry[1], views=-entry[0],
                                seq=r["seq"]))
        self.top = new
        return out


class RankingEntries(KeyMachine):
    """Items that enter a window's top ``n`` one by one, each with its final
    count; reports every rank that then holds another item."""

    def __init__(self, window_end_ms: int, n: int):
        self.window_end_ms, self.n = window_end_ms, n
        self.top: list[tuple] | None = None   # (-count, item), best first

    def row(self, r):
        if self.top is None:
            self.top = [(e["less"], e["item"]) for e in r["top"]]
        item, less = r["item_id"], -r["views"]
        # Items come by rising id, so equal counts stay ahead.
        place = sum(e[0] <= less for e in self.top)
        self.top.insert(place, (less, item))
        del self.top[self.n:]
        return [{"window_end_ms": self.window_end_ms, "entered": item, "row_num": rank, "item_id": e[1], "icount": -e[0]}
                for rank, e in enumerate(self.top[place:], start=place + 1)]

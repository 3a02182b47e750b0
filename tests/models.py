"""Small single-process models of the timer jobs, written directly from
their rules, used to check the Spark jobs on small tables."""

from __future__ import annotations

import pandas as pd


def arrival_clock(df: pd.DataFrame, time_col: str) -> pd.Series:
    """Largest time among rows with seq up to and including each row's."""
    per_seq = df.groupby("seq")[time_col].max().sort_index().cummax()
    return df["seq"].map(per_seq)


def anchored(df: pd.DataFrame, length: int = 10_000) -> list[tuple]:
    df = df.assign(clock=arrival_clock(df, "timestamp")).sort_values("seq", kind="stable")
    out = []
    for key, g in df.groupby("id", sort=False):
        end, n = None, 0
        for c in g["clock"]:
            if end is not None and c > end:
                out.append((key, end, n))
                end = None
            if end is None:
                end, n = c + length, 0
            n += 1
        if end is not None:
            out.append((key, end, n))
    return out


def rising(df: pd.DataFrame, duration: int = 1_000) -> list[tuple]:
    df = df.assign(clock=arrival_clock(df, "timestamp")).sort_values("seq", kind="stable")
    df = df[df["temperature"].notna()]
    out = []
    for key, g in df.groupby("id", sort=False):
        prev, timer = 0.0, None
        for c, t in zip(g["clock"], g["temperature"]):
            if timer is not None and c > timer:
                out.append((key, timer))
                timer = None
            if prev == 0.0 or t < prev:
                timer = None
            elif t > prev and timer is None:
                timer = c + duration
            prev = t
        if timer is not None:
            out.append((key, timer))
    return out


def order_state(df: pd.DataFrame, wait: int = 5_000) -> list[tuple]:
    df = df.assign(clock=arrival_clock(df, "event_time")).sort_values("seq", kind="stable")
    out = []
    for key, g in df.groupby("order_id", sort=False):
        state, timer = None, None
        for c, et, t in zip(g["clock"], g["event_type"], g["event_time"]):
            if timer is not None and c > timer:
                if state == "create":
                    out.append((key, "timeout", timer))
                state, timer = None, None
            if et == "create":
                if state is None:
                    state, timer = "create", t + wait
            else:
                state = et
                out.append((key, "paid", t))
        if timer is not None and state == "create":
            out.append((key, "timeout", timer))
    return out


def early_event_time(df: pd.DataFrame, size: int = 10_000, delay: int = 1) -> list[tuple]:
    """Counts so far of all open windows whenever the watermark gets to or past
    a whole second, the final ones once it reaches a window's end."""
    counts: dict[tuple, int] = {}
    emitted: dict[tuple, int] = {}
    out, now = [], None

    def emit(window, seq, final):
        emitted[window] = emitted.get(window, 0) + 1
        out.append((window[0], window[1] + size, emitted[window], seq, counts[window], final))

    for seq, rows in df.groupby("seq", sort=True):
        for sensor, at in zip(rows["id"], rows["timestamp"]):
            start = at - at % size
            if now is None or start + size > now:
                counts[sensor, start] = counts.get((sensor, start), 0) + 1
        before, top = now, int(rows["timestamp"].max()) - delay
        now = top if now is None else max(now, top)
        if before is None or now // 1000 > before // 1000:
            for window in list(counts):
                final = window[1] + size <= now
                emit(window, seq, final)
                if final:
                    del counts[window]
    for window in counts:
        emit(window, None, True)
    return out


def ranking_entries(df: pd.DataFrame, n: int = 3) -> list[tuple]:
    """Items enter each window's ranking by rising id; one message per number that changes hands."""
    views: dict[int, dict[int, int]] = {}
    for item, ts in df.loc[df["behavior"] == "pv", ["item_id", "ts"]].itertuples(index=False):
        for k in range(1, 13):
            window = views.setdefault((ts // 300 + k) * 300, {})
            window[item] = window.get(item, 0) + 1
    out = []
    for end, window in views.items():
        top = []
        for item in sorted(window):
            new = sorted([*top, (-window[item], item)])[:n]
            out += [(end * 1000, item, k + 1, e[1], -e[0]) for k, e in enumerate(new) if top[k:k + 1] != [e]]
            top = new
    return out


def hot_items_changes(ub: pd.DataFrame, n: int = 3) -> list[tuple]:
    """Add messages of the running top-n per sliding window, row by row."""
    v = ub[ub["behavior"] == "pv"].sort_values("seq", kind="stable")
    counts: dict[tuple, int] = {}
    tops: dict[int, list] = {}
    out = []
    for item, ts, seq in zip(v["item_id"], v["ts"], v["seq"]):
        first_end = (ts * 1000 - (ts * 1000) % 300_000) + 300_000
        for k in range(12):
            we = first_end + k * 300_000
            c = counts[(item, we)] = counts.get((item, we), 0) + 1
            old = tops.get(we, [])
            new = sorted([e for e in old if e[1] != item] + [(-c, item)])[:n]
            for rank, e in enumerate(new, start=1):
                if rank > len(old) or old[rank - 1] != e:
                    out.append((we, rank, e[1], -e[0], seq))
            tops[we] = new
    return out


def chain_starts(values, gap):
    """The latest element of the greedy chain at or before each of the rising ``values``."""
    start, found = None, []
    for value in values:
        if start is None or value > start + gap:
            start = value
        found.append(start)
    return found

"""Caller functions over groups of rows, batched through Arrow.

``applyInPandas`` pays a fixed JVM-to-Python round trip per group, which
dominates when groups are many and small (one sensor's five seconds).
Here groups are hash-partitioned and sorted, and one Python task walks the
groups of whole Arrow batches, carrying a group that straddles two batches.
Memory per task stays one group plus one batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame


def apply_sorted_groups(df: DataFrame, group_cols: Sequence[str],
                        fn: Callable[[tuple, pd.DataFrame], pd.DataFrame],
                        schema: str, num_partitions: int | None = None) -> DataFrame:
    """Call ``fn(key, rows)`` once per distinct ``group_cols`` value.

    ``rows`` holds all columns of the group's rows (group columns
    included).  ``fn`` returns one row as a dict, a list of dict rows, or a
    pandas frame, with the columns of ``schema``.
    """
    group_cols = list(group_cols)
    if num_partitions:
        parted = df.repartition(num_partitions, *group_cols)
    else:
        parted = df.repartition(*group_cols)
    ordered = parted.sortWithinPartitions(*group_cols)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending: pd.DataFrame | None = None
        for batch in batches:
            if pending is not None and len(pending):
                batch = pd.concat([pending, batch], ignore_index=True)
            if not len(batch):
                continue
            # The last group may continue in the next batch: hold it back.
            last_key = tuple(batch.iloc[-1][c] for c in group_cols)
            is_last = pd.Series(True, index=batch.index)
            for c, v in zip(group_cols, last_key):
                is_last &= (batch[c] == v) if not pd.isna(v) else batch[c].isna()
            pending = batch[is_last]
            done = batch[~is_last]
            out = _collect(fn(k if isinstance(k, tuple) else (k,), g)
                           for k, g in done.groupby(group_cols, sort=False, dropna=False))
            if out is not None:
                yield out
        if pending is not None and len(pending):
            k = tuple(pending.iloc[0][c] for c in group_cols)
            out = _collect([fn(k, pending)])
            if out is not None:
                yield out

    return ordered.mapInPandas(run, schema)


def _collect(results) -> pd.DataFrame | None:
    """Gather callback results: a dict is one row, a list holds dict rows,
    a pandas frame holds many rows."""
    rows: list[dict] = []
    frames: list[pd.DataFrame] = []
    for r in results:
        if r is None:
            continue
        if isinstance(r, dict):
            rows.append(r)
        elif isinstance(r, pd.DataFrame):
            if len(r):
                frames.append(r)
        else:
            rows.extend(r)
    if rows:
        frames.append(pd.DataFrame.from_records(rows))
    if not frames:
        return None
    return frames[0] if len(frames) == 1 else pd.concat(frames, ignore_index=True)

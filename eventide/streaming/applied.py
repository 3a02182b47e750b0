"""A caller's function applied to all rows of a key and window of a live feed."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.streaming.jobs import inclusive_delay

# From key, window bounds (epoch ms) and rows to one result row.
WindowFunction = Callable[[tuple, tuple[int, int], pd.DataFrame], dict]


def window_apply_stream(events: DataFrame, key: str, time_ms: str, columns: list[str], function: WindowFunction,
                        schema: str, size_ms: int = 5_000, delay_ms: int = 10_000) -> DataFrame:
    """Call ``function`` once per key and tumbling window, as soon as the window closes.

    It gets every row of the window that is at most ``delay_ms`` late, copies
    included, with ``columns`` in any order; Spark holds them until the
    watermark has passed the window's end.  Such a group is bounded by the
    key's rate times the window length.
    """
    at = F.timestamp_millis(time_ms)
    values = [f"_column{i}" for i in range(len(columns))]
    closed = (events.withColumn("_at", at).withWatermark("_at", inclusive_delay(delay_ms))
              .groupBy(F.col(key), F.window("_at", f"{size_ms} milliseconds").alias("_window"))
              .agg(F.collect_list(F.struct(*columns)).alias("_rows"))
              .select(key, F.unix_millis("_window.start").alias("_start"),
                      *[F.col("_rows")[c].alias(v) for c, v in zip(columns, values)]))

    def apply(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [function((own,), (start, start + size_ms), rows) for own, start, rows in zip(
                batch[key], batch["_start"], frames(dict(zip(columns, (batch[v] for v in values)))))]
            if found:
                yield pd.DataFrame(found)

    return closed.mapInPandas(apply, schema)


def frames(columns: dict[str, pd.Series]) -> Iterator[pd.DataFrame]:
    """A frame per group from columns that hold an array per group.

    Most groups have a row or two, so they are cut from one frame: building one
    for each would cost far more than its rows.
    """
    joined, ends = {}, []
    for name, arrays in columns.items():
        if len(arrays):
            ends = np.cumsum([len(a) for a in arrays]).tolist()
            # Whole numbers stay exact beside groups with nulls.
            mixed = len({a.dtype for a in arrays}) > 1
            joined[name] = np.concatenate([a.astype(object) if mixed else a for a in arrays])
    rows = pd.DataFrame(joined)
    mixed = bool((rows.dtypes == object).any())
    for start, end in zip([0, *ends], ends):
        group = rows.iloc[start:end].copy(deep=False)
        group.index = pd.RangeIndex(end - start)
        yield group.infer_objects() if mixed else group

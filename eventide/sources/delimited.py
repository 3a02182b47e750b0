"""Typed rows from delimited text lines (no quote handling).

A layout is a list of ``(name, type)`` fields and a separator pattern.  Each
field is cast with ``try_cast``; ``parsed`` is false when the field count
differs or any cast fails, so bad lines can be routed aside instead of
failing the job.  Provided layouts: sensor readings, the shop behaviour
log, and ``key seconds`` lines (seconds turned into milliseconds).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Field layouts of the three line formats.
SENSOR_LAYOUT = [("id", "string"), ("timestamp", "bigint"), ("temperature", "double")]
BEHAVIOR_LAYOUT = [("user_id", "bigint"), ("item_id", "bigint"), ("category_id", "bigint"),
                   ("behavior", "string"), ("ts", "bigint")]
KEY_SECONDS_LAYOUT = [("key", "string"), ("ts", "bigint")]


def parse_delimited(lines: DataFrame, fields: Sequence[tuple[str, str]], sep: str = ",",
                    line_col: str = "line", trim: bool = True) -> DataFrame:
    """Split ``line_col`` at ``sep`` (a pattern) into the typed ``fields``."""
    parts = F.split(F.col(line_col), sep, -1)
    cols, ok = [], F.size(parts) == len(fields)
    for i, (name, typ) in enumerate(fields):
        raw = F.trim(F.get(parts, i)) if trim else F.get(parts, i)
        val = raw if typ == "string" else raw.try_cast(typ)
        cols.append(val.alias(name))
        ok = ok & val.isNotNull()
    return lines.select("*", *cols, F.coalesce(ok, F.lit(False)).alias("parsed"))


def key_seconds(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``key seconds`` lines as ``(key, ts_ms)``."""
    out = parse_delimited(lines, KEY_SECONDS_LAYOUT, " ", line_col)
    return out.withColumn("ts_ms", F.col("ts") * 1000)

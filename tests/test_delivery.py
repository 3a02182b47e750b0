"""Sinks: what the target holds after delivery, replays and restarts.

All rows here are made up for the tests.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd

from eventide.functions.scalars import _shortest_text
from eventide.session import new_run_dir
from eventide.sinks import files
from eventide.sources.tables import SCHEMAS


def _readings(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["sensor_readings"])


def test_text_sink_keeps_lines(spark):
    out = new_run_dir(spark, "test_text_sink")
    lines = spark.createDataFrame([("a,1,2\r",), ("",), ("x" * 5000,), ("a,1,2\r",)], "line string")
    files.write_text_hourly(lines, "line", out)
    got = Counter(r["line"] for r in files.read_text_lines(spark, out).collect())
    assert got == Counter(["a,1,2\r", "", "x" * 5000, "a,1,2\r"])

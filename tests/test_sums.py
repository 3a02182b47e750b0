"""Sums and means with readings that broken sensors send."""

from __future__ import annotations

import math

import pytest

from eventide.plans import sensors
from eventide.sources.tables import SCHEMAS

# Made-up readings, all of one window: id, time, temperature, seq.
ROWS = [("large", 0, 1e25, 1), ("large", 1, 3.0, 2), ("small", 0, 1e-20, 3), ("small", 1, None, 4),
        ("nan", 0, 5.0, 5), ("nan", 1, math.nan, 6), ("null", 0, None, 7), ("plain", 0, 0.1, 8), ("plain", 1, 0.2, 9)]
MEANS = {"large": 5e24, "small": 1e-20, "nan": math.nan, "null": None, "plain": 0.15}


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("sums"))
    spark.createDataFrame(ROWS, SCHEMAS["sensor_readings"]).write.parquet(f"{folder}/sensor_readings.parquet")
    return folder


def same(found: dict, expected: dict) -> bool:
    return found.keys() == expected.keys() and all(
        found[k] is expected[k] if expected[k] is None else found[k] == pytest.approx(expected[k], rel=1e-12, nan_ok=True)
        for k in expected)


@pytest.mark.parametrize("job", [sensors.udaf_group_avg, sensors.tumbling_avg, sensors.sensor_window_summary])
def test_means_hold_any_reading(spark, base, job):
    assert same({r.id: r.avg_temp for r in job(spark, base).collect()}, MEANS)

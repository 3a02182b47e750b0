"""Golden and boundary cases on tiny tables built by the tests.

All rows here are made up for the tests.
"""

from __future__ import annotations

from collections import Counter

import pytest

from eventide.plans import (
    flagship, lateness, patterns, sensors, text, timers)
from eventide.sources.tables import SCHEMAS


@pytest.fixture
def tables(spark, tmp_path):
    def write(**named_rows) -> str:
        for name, rows in named_rows.items():
            spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(
                str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)
    return write


def rows_of(df, *cols):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def test_running_word_count(spark, tables):
    base = tables(text_lines=[(1, 0, "x"), (2, 0, "hello world"), (3, 0, "x"), (4, 0, "x")])
    got = rows_of(text.running_word_count(spark, base), "word", "count")
    assert got == Counter([("x", 1), ("hello", 1), ("world", 1), ("x", 2), ("x", 3)])


def test_word_split_edges(spark, tables):
    base = tables(text_lines=[(1, 0, ""), (2, 0, " \t "), (3, 0, " a  b "), (4, 0, None)])
    got = rows_of(text.running_word_count(spark, base), "line_id", "pos", "word")
    assert got == Counter([(1, 0, ""), (3, 0, ""), (3, 1, "a"), (3, 2, ""), (3, 3, "b")])


def test_flat_map_colors(spark, tables):
    base = tables(text_lines=[(1, 0, "white black white gray black white White")])
    got = Counter(r["word"] for r in text.flat_map_colors(spark, base).collect())
    assert got == Counter({"white": 3, "black": 4})


def test_consecutive_failures(spark, tables):
    def logins(kinds, times):
        return [("u", f"198.51.100.{i}", k, t * 1000, i) for i, (k, t) in enumerate(zip(kinds, times))]
    base = tables(login_events=logins(["fail"] * 4, [1, 2, 3, 4]))
    assert patterns.consecutive_failures(spark, base).count() == 2


@pytest.mark.parametrize("kinds,times", [
    (["fail", "success", "fail", "fail"], [1, 2, 3, 4]),
    (["fail", "fail", "fail"], [1, 2, 11]),
    (["fail", "FAIL", "fail"], [1, 2, 3]),
])
def test_consecutive_failures_none(spark, tables, kinds, times):
    base = tables(login_events=[("u", None, k, t * 1000, i)
                                for i, (k, t) in enumerate(zip(kinds, times))])
    assert patterns.consecutive_failures(spark, base).count() == 0


ORDER_CASES = [
    ([("create", 2), ("pay", 7)], [("timeout", 7000)], [("paid", 7000)]),
    ([("create", 2), ("pay", 9)], [("timeout", 7000)], [("timeout", 7000), ("paid", 9000)]),
    ([("create", 2), ("cancel", 3)], [], [("paid", 3000)]),
    ([("pay", 1), ("create", 2)], [("timeout", 7000)], [("paid", 1000)]),
]


@pytest.mark.parametrize("events,pattern_out,state_out", ORDER_CASES)
def test_order_pattern_and_state(spark, tables, events, pattern_out, state_out):
    base = tables(order_events=[("o", k, t * 1000, i) for i, (k, t) in enumerate(events)])
    assert rows_of(patterns.order_timeout_pattern(spark, base), "status", "at_ms") == \
        Counter(pattern_out)
    assert rows_of(timers.order_timeout_state(spark, base), "status", "at_ms") == \
        Counter(state_out)


def test_hash_code(spark, tables):
    base = tables(sensor_readings=[("sensor_1", 0, 1.0, 1), ("sensor_10", 0, 1.0, 2)])
    got = {r["id"]: r["hash"] for r in sensors.udf_scalar_hash(spark, base).collect()}
    assert got == {"sensor_1": -263751368, "sensor_10": 413642664}


def test_split_table_function_and_lateral(spark, tables):
    base = tables(text_lines=[(1, 0, "hello#world"), (2, 0, "a##b#"), (3, 0, "#"),
                              (4, 0, ""), (5, 0, None)])
    got = rows_of(text.udtf_split(spark, base), "line_id", "word", "length")
    assert got == Counter([(1, "hello", 5), (1, "world", 5), (2, "a", 1), (2, "", 0),
                           (2, "b", 1), (4, "", 0)])
    lat = rows_of(text.lateral_split(spark, base), "line_id", "pos")
    assert lat[(3, None)] == 1 and lat[(5, None)] == 1 and sum(lat.values()) == 8


def test_rising_alert_example(spark, tables):
    base = tables(sensor_readings=[("s", t, v, i) for i, (t, v) in enumerate(
        [(0, 10.0), (100, 11.0), (200, 11.0), (1500, 12.0), (1600, 9.0)])])
    assert rows_of(timers.rising_alert(spark, base), "alert_ms") == Counter([(1100,)])


def test_anchored_example(spark, tables):
    base = tables(sensor_readings=[("s", t * 1000, 1.0, i) for i, t in enumerate([3, 8, 12, 14, 30])])
    assert rows_of(timers.anchored_window_count(spark, base), "end_ms", "count") == \
        Counter([(13000, 3), (24000, 1), (40000, 1)])


def test_late_rows_and_window_lateness(spark, tables):
    base = tables(sensor_readings=[("s", t * 1000, 1.0, i) for i, t in enumerate([1, 9, 5, 12, 3])])
    late = {r["timestamp"] for r in lateness.late_rows(spark, base).collect() if r["late"]}
    assert late == {5000, 3000}
    wl = {r["timestamp"] for r in lateness.late_window_rows(spark, base).collect() if r["late"]}
    assert wl == {3000}


def test_allowed_lateness(spark, tables):
    base = tables(sensor_readings=[("s", t * 1000, 1.0, i)
                                   for i, t in enumerate([1, 2, 10, 3, 15, 4])])
    got = rows_of(lateness.allowed_lateness(spark, base), "window_end", "count",
                  "is_update")
    ends = sorted({k[0] for k in got})
    assert Counter({(k[1], k[2]): v for k, v in got.items() if k[0] == ends[0]}) == \
        Counter([(2, False), (3, True)])
    assert sum(got.values()) == 4


def test_early_results(spark, tables):
    base = tables(text_lines=[(1, 7200, "a"), (2, 8500, "b")])
    got = rows_of(lateness.early_results_periodic(spark, base), "count", "final")
    assert got == Counter([(1, False), (2, False), (2, True)])


def test_control_gate(spark, tables):
    base = tables(sensor_switches=[("s", 10_000, 0, 1), ("s", 60_000, 5_000, 2)],
                  sensor_readings=[("s", t * 1000, 1.0, i) for i, t in enumerate([1, 7, 12])])
    assert rows_of(patterns.control_gate(spark, base), "timestamp") == Counter([(1000,), (7000,)])


def test_sliding_min_membership(spark, tables):
    base = tables(sensor_readings=[("s", 4000, 1.0, 1), ("s", 5000, 2.0, 2)])
    got = {(r["window_start"].second, r["min_temp"]) for r in sensors.sliding_min(spark, base).collect()}
    assert got == {(0, 1.0), (2, 1.0), (4, 1.0)}


def test_hot_items_tie_break(spark, tables):
    rows = [(1, 9, 1, "pv", 10, 1), (1, 9, 1, "pv", 11, 2), (1, 3, 1, "pv", 12, 3),
            (1, 2, 1, "pv", 13, 4), (1, 1, 1, "pv", 14, 5), (1, 7, 1, "PV", 15, 6)]
    base = tables(user_behavior=rows)
    first = min(r["window_end"] for r in flagship.hot_items(spark, base).collect())
    top = sorted((r["rank"], r["item_id"]) for r in flagship.hot_items(spark, base).collect()
                 if r["window_end"] == first)
    assert top == [(1, 9), (2, 1), (3, 2)]


def test_lateral_split_forms_agree(spark, tables):
    base = tables(text_lines=[(1, 0, "hello#world"), (2, 0, "a##b#"), (3, 0, "#"),
                              (4, 0, ""), (5, 0, None), (6, 0, "x\U0001F600#")])
    cols = ("line_id", "s", "pos", "word", "length")
    assert rows_of(text.lateral_split(spark, base), *cols) == \
        rows_of(text.lateral_split_sql(spark, base), *cols)


def test_freezing_boundary(spark, tables):
    base = tables(sensor_readings=[("s", 1, 31.9, 1), ("s", 2, 32.0, 2), ("s", 3, None, 3)])
    got = rows_of(sensors.freezing_alarm_side_output(spark, base), "branch", "temperature")
    assert got == Counter([("main", 31.9), ("main", 32.0), ("main", None), ("alarm", 31.9)])


def test_event_time_reminders_merge(spark, tables):
    base = tables(sensor_readings=[("s", t * 1000, 1.0, i) for i, t in enumerate([1, 1, 2])])
    assert rows_of(sensors.event_time_reminders(spark, base), "due_ms") == \
        Counter([(11000,), (12000,)])


def test_co_map_and_co_flat_map(spark, tables):
    base = tables(sensor_readings=[("1", 0, 65.0, 1)], sensor_switches=[("1", 7, 0, 2)])
    assert rows_of(sensors.co_map(spark, base), "side", "value") == \
        Counter([("left", "65.0"), ("right", "7")])
    assert rows_of(sensors.co_flat_map(spark, base), "side", "copy") == \
        Counter([("left", 1), ("left", 2), ("right", 1)])


def test_partition_transform_adds_one(spark, tables):
    base = tables(sensor_switches=[("s", d, 0, i) for i, d in enumerate([1, 2, 3, None])])
    got = rows_of(sensors.partition_transform(spark, base), "seq", "value")
    assert got == Counter([(0, 2), (1, 3), (2, 4), (3, None)])


def test_delimited_layouts(spark):
    from eventide.sources import delimited as D
    lines = spark.createDataFrame([("sensor_1,1547718199,35.8",), ("sensor_1,x,1",), ("a,1",)],
                                  "line string")
    got = [(r["id"], r["timestamp"], r["parsed"])
           for r in D.parse_delimited(lines, D.SENSOR_LAYOUT).collect()]
    assert got[0] == ("sensor_1", 1547718199, True) and not got[1][2] and not got[2][2]
    # made-up shop log line for the test
    shop = spark.createDataFrame([("543462,1715,1464116,pv,1511658000",)], "line string")
    r = D.parse_delimited(shop, D.BEHAVIOR_LAYOUT).first()
    assert (r["item_id"], r["behavior"], r["parsed"]) == (1715, "pv", True)
    ks = D.key_seconds(spark.createDataFrame([("a 1",)], "line string")).first()
    assert (ks["key"], ks["ts_ms"]) == ("a", 1000)


def test_null_key_runs_across_blocks(spark):
    from eventide.operators.arrival import keyed_running
    from pyspark.sql import functions as F
    rows = [(None if i % 2 else "k", i, 1.0) for i in range(40)]
    df = spark.createDataFrame(rows, "k string, seq long, v double")
    out = keyed_running(df, ["k"], ["seq"], [("s", "sum", F.col("v"))], rows_per_block=5)
    last = {r["k"]: r["s"] for r in out.where("seq >= 38").collect()}
    assert last == {"k": 20.0, None: 20.0}


def test_report_text_is_utc_whatever_the_session_zone(spark, tables):
    base = tables(user_behavior=[(1, 9, 1, "pv", 1_772_409_601, 1)])
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        texts = [r["report"] for r in flagship.hot_items_report(spark, base).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert "Time: 2026-03-02 00:05:00.0\n" in min(texts)
    first = sorted(texts)[0].split("\n")
    assert first[0] == "=" * 26 and first[2] == "No.1:  item = 9  views = 1"
    assert first[3] == "=" * 27 and first[4:] == ["", "", ""]


def test_running_lists_are_cut_after_sorting(spark):
    from eventide.operators.arrival import keyed_running
    from pyspark.sql import functions as F

    rows = [(k % 2, k, None if k % 7 == 0 else [str(k), None][:k % 3]) for k in range(40)]
    df = spark.createDataFrame(rows, "k int, seq long, v array<string>")
    out = keyed_running(df, ["k"], ["seq"], [("all", "concat", F.col("v"))], rows_per_block=5)
    for row in out.collect():
        assert row["all"] == [x for k, seq, v in rows if k == row["k"] and seq <= row["seq"] for x in v or []]
    # The plan is printed from its end: the lists join the rows after the last window.
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("Window")


def test_keyed_scans_take_tasks_by_row_count(spark):
    from eventide.operators.arrival import keyed_lag, keyed_running
    from pyspark.sql import functions as F
    # All rows share one order value, so there is one block.
    df = spark.range(4000).select(F.col("id").cast("string").alias("k"), F.lit(7).alias("at"), F.lit(1).alias("v"))
    for out in (keyed_running(df, ["k"], ["at"], [("s", "sum", F.col("v"))], rows_per_block=100),
                keyed_lag(df, ["k"], ["at"], "at", F.col("v"), 1, rows_per_block=100).withColumn("s", F.lit(1))):
        tasks = out.groupBy(F.spark_partition_id()).agg(F.count("*"), F.sum("s")).collect()
        assert sum(r[1] for r in tasks) == sum(r[2] for r in tasks) == 4000
        assert max(r[1] for r in tasks) < 400

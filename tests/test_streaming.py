"""Streaming jobs on small file feeds built by the tests.

All rows here are made up for the tests.  Each feed ends with a row far in
the future so the watermark passes everything before it.
"""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventide.plans import flagship, lateness
from eventide.plans import patterns as event_patterns
from eventide.plans import timers as timer_plans
from eventide.sources.tables import SCHEMAS, read_stream_table
from eventide.streaming import corrections, gate, jobs, patterns, resumable

FAR_MS = 4 * 10**12


def _land(spark, folder, table, batches):
    for rows in batches:
        spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(folder)


def _drain(writer):
    q = writer.trigger(availableNow=True).start()
    try:
        q.awaitTermination(300)
    finally:
        q.stop()
    assert q.exception() is None


def _run_pattern(spark, tmp_path, table, batches, build):
    src, out, ck = (str(tmp_path / n) for n in ("src", "out", "ck"))
    _land(spark, src, table, batches)
    stream = build(read_stream_table(spark, src, table))
    _drain(stream.writeStream.format("parquet").option("path", out)
           .option("checkpointLocation", ck))
    return spark.read.parquet(out)


LOGINS = [
    [("u1", "198.51.100.1", "fail", 1000, 1), ("u1", "198.51.100.2", "fail", 2000, 2),
     ("u2", None, "fail", 1000, 3), ("u2", None, "success", 1500, 4)],
    [("u1", "198.51.100.3", "fail", 3000, 5), ("u1", "198.51.100.4", "fail", 4000, 6),
     ("u2", None, "fail", 2000, 7), ("u2", None, "fail", 2500, 8)],
    [("u1", None, "fail", 30_000, 9), ("end", None, "success", FAR_MS, 10)],
]


def test_failure_stream(spark, tmp_path):
    got = _run_pattern(spark, tmp_path, "login_events", LOGINS, patterns.failures_stream)
    assert Counter((r["user_id"], r["first_ms"], r["last_ms"]) for r in got.collect()) == \
        Counter([("u1", 1000, 3000), ("u1", 2000, 4000)])


ORDERS = [
    [("o1", "create", 2000, 1), ("o2", "create", 3000, 2), ("o3", "create", 2000, 3)],
    [("o2", "pay", 4000, 4), ("o3", "pay", 7000, 5), ("o4", "create", 20_000, 6)],
    [("o4", "cancel", 21_000, 7), ("end", "end", FAR_MS, 8)],
]


def test_order_timeout_stream(spark, tmp_path):
    got = _run_pattern(spark, tmp_path, "order_events", ORDERS, patterns.order_timeouts_stream)
    assert Counter((r["order_id"], r["status"], r["at_ms"]) for r in got.collect()) == \
        Counter([("o1", "timeout", 7000), ("o2", "paid", 4000), ("o3", "timeout", 7000)])


@pytest.mark.parametrize("late_ms", [10_000, 10_001])
def test_rows_exactly_as_late_as_allowed_take_part(spark, tmp_path, late_ms):
    latest = 100_000
    first = latest - late_ms
    batches = [[("x", None, "success", latest, 1)], [("x", None, "success", latest, 2)],
               [("u", None, "fail", first, 3)], [("u", None, "fail", first + 500, 4)],
               [("u", None, "fail", first + 900, 5)], [("x", None, "success", FAR_MS, 6)]]
    got = _run_pattern(spark, tmp_path, "login_events", batches, patterns.failures_stream)
    assert got.count() == (1 if late_ms == 10_000 else 0)


@pytest.mark.parametrize("late_s", [600, 601])
def test_join_keeps_rows_exactly_as_late_as_allowed(spark, tmp_path, late_s):
    latest = 1_000_000
    clicks = [[("x", str(latest), "click", "p", 1)], [("x", str(latest), "click", "p", 2)],
              [("u", str(latest - late_s), "click", "p", 3)]]
    browses = [[("x", str(latest), "browse", "q", "1", 1)], [("x", str(latest), "browse", "q", "1", 2)],
               [("u", str(latest - late_s), "browse", "q", "1", 3)]]
    c, b, out, ck = (str(tmp_path / n) for n in ("clicks", "browses", "out", "ck"))
    _land(spark, c, "page_clicks", clicks)
    _land(spark, b, "product_browses", browses)
    _drain(jobs.interval_join_stream(read_stream_table(spark, c, "page_clicks"),
                                     read_stream_table(spark, b, "product_browses"), out, ck))
    assert spark.read.parquet(out).where("user_id = 'u'").count() == (1 if late_s == 600 else 0)


def test_idle_users_leave_no_state(spark, tmp_path):
    src, out, ck = (str(tmp_path / n) for n in ("src", "out", "ck"))
    users = [(f"u{k}", None, "fail", 1000 + k, k) for k in range(50)]
    _land(spark, src, "login_events", [users, [("end", None, "success", FAR_MS, 99)]])
    query = (patterns.failures_stream(read_stream_table(spark, src, "login_events")).writeStream
             .format("parquet").option("path", out).option("checkpointLocation", ck)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    assert query.recentProgress[0]["stateOperators"][0]["numRowsTotal"] == 50
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1


def test_hot_items_stream_equals_batch(spark, tmp_path):
    views = [(u, item, 1, "pv", t, s) for s, (u, item, t) in enumerate(
        [(1, 9, 100), (2, 9, 200), (3, 3, 400), (4, 2, 4000), (5, 1, 5000), (6, 7, 9000),
         (7, 7, 9100), (8, 7, 9200), (9, 3, 12000)])]
    batch_dir = str(tmp_path / "batch")
    spark.createDataFrame(views, SCHEMAS["user_behavior"]).write.parquet(
        f"{batch_dir}/user_behavior.parquet")
    exp = Counter(tuple(r) for r in flagship.hot_items(spark, batch_dir).collect())
    src, out, ck = (str(tmp_path / n) for n in ("src", "out", "ck"))
    _land(spark, src, "user_behavior",
          [views[:4], views[4:], [(0, 0, None, "pv", FAR_MS // 1000, 99)]])
    _drain(jobs.hot_items_stream(read_stream_table(spark, src, "user_behavior"), out, ck))
    got = Counter(tuple(r) for r in jobs.read_batches(
        spark, out, ["window_end", "item_id", "views", "rank"]).collect())
    assert got == exp


def test_window_aggregate_stream_matches_batch(spark, tmp_path):
    from pyspark.sql import functions as F

    from eventide.plans import sensors

    # Ordered made-up readings, so no row is behind the watermark.
    rows = [(f"s{i % 3}", 1_000_000 + i * 700, float(i % 17), i) for i in range(120)]
    batch_dir = str(tmp_path / "batch")
    spark.createDataFrame(rows, SCHEMAS["sensor_readings"]).write.parquet(
        f"{batch_dir}/sensor_readings.parquet")
    exp = Counter((r["id"], r["window_start"], r["n"], r["max_temp"])
                  for r in sensors.sensor_window_summary(spark, batch_dir).collect())
    src, out, ck = (str(tmp_path / n) for n in ("src", "out", "ck"))
    _land(spark, src, "sensor_readings",
          [rows[:60], rows[60:], [("end", FAR_MS, 0.0, 10**6)]])
    _drain(jobs.window_aggregate_stream(
        read_stream_table(spark, src, "sensor_readings"), ["id"], "timestamp", "10 seconds",
        "1 second", [F.count(F.lit(1)).alias("n"), F.max("temperature").alias("max_temp")],
        out, ck))
    got = Counter((r["id"], r["window_start"], r["n"], r["max_temp"])
                  for r in spark.read.parquet(out).where("id != 'end'").collect())
    assert got == exp


def test_stream_table_reads_back_as_inserts(spark, tmp_path):
    rows = [("s1", 1_000_000 + i, None if i == 3 else float(i), i) for i in range(10)]
    src, out, ck = (str(tmp_path / n) for n in ("src", "out", "ck"))
    _land(spark, src, "sensor_readings", [rows[:5], rows[5:]])
    jobs.register_stream_table(read_stream_table(spark, src, "sensor_readings"), "live_readings")
    _drain(spark.table("live_readings").writeStream.outputMode("append").format("parquet")
           .option("path", out).option("checkpointLocation", ck))
    got = Counter((r["id"], r["temp"]) for r in spark.read.parquet(out).collect())
    assert got == Counter((r[0], r[2]) for r in rows)


def _live_readings(seed, count=160):
    """Readings of a few sensors with jumps in time, some of them late or delivered twice."""
    rng, clock, rows = random.Random(seed), 100_000, []
    for seq in range(count):
        clock += rng.choice([0, 200, 900, 2500])
        row = (f"s{rng.randint(0, 3)}", clock - rng.choice([0, 0, 0, 3000, 7000, 9000, 14_000]), float(seq), seq)
        rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


@pytest.mark.parametrize("cuts", [[], [30], [10, 11, 60, 61, 62, 140]])
def test_live_corrections_do_not_depend_on_the_batches(spark, tmp_path, cuts):
    rows = _live_readings(5)
    base = str(tmp_path / "base")
    spark.createDataFrame(rows, SCHEMAS["sensor_readings"]).write.parquet(f"{base}/sensor_readings.parquet")
    src, out, state, ck = (str(tmp_path / n) for n in ("src", "out", "state", "ck"))
    for first, end in zip([0, *cuts], [*cuts, 1 << 60]):
        # Each part is a batch of its own in a job that starts anew.
        _land(spark, src, "sensor_readings", [[r for r in rows if first <= r[3] < end]])
        _drain(corrections.allowed_lateness_stream(read_stream_table(spark, src, "sensor_readings"), out, state, ck))
        early = jobs.read_batches(spark, out, corrections.RESULT).count()
        assert early > 0 or end < 30
    found = jobs.read_batches(spark, out, corrections.RESULT).unionByName(corrections.unpublished(spark, state))
    expected = [tuple(r) for r in lateness.allowed_lateness(spark, base).collect()]
    assert Counter(map(tuple, found.collect())) == Counter(expected)
    assert {r[-1] for r in expected} == {True, False}


@pytest.mark.parametrize("cuts", [[0, 300], [0, 1, 150, 151, 300]])
def test_live_periods_do_not_depend_on_the_batches(spark, tmp_path, cuts):
    rng = random.Random(5)
    rows = [("idle", 50_000, None, -1)] + [
        (f"s{rng.choice([0, 0, 0, 1, 2])}", 50_000 + 700 * seq - rng.choice([0, 0, 20_000]), None, seq)
        for seq in range(299)]
    src, out, state, ck = (str(tmp_path / n) for n in ("src", "out", "state", "ck"))
    for start, end in zip(cuts, cuts[1:]):
        _land(spark, src, "sensor_readings", [rows[start:end]])
        # A new job each time, as after a restart.
        _drain(resumable.anchored_count_stream(read_stream_table(spark, src, "sensor_readings"), out, state, ck))
    left = resumable.flush_at_end(spark, state)
    expected = timer_plans.anchored_counts(spark.createDataFrame(rows, SCHEMAS["sensor_readings"])).collect()
    found = resumable.closed_periods(spark, out).unionByName(left).collect()
    assert Counter(map(tuple, found)) == Counter(map(tuple, expected))
    assert "idle" not in {r["id"] for r in left.collect()}


def test_old_state_is_removed_while_a_job_runs(spark, tmp_path):
    rows = [("s", 1000 * k, None, k) for k in range(5)]
    src, out, state, ck = (str(tmp_path / n) for n in ("src", "out", "state", "ck"))
    _land(spark, src, "sensor_readings", [[r] for r in rows])
    _drain(resumable.anchored_count_stream(read_stream_table(spark, src, "sensor_readings"), out, state, ck))
    assert len(list((tmp_path / "state").iterdir())) == 2


def test_gate_on_two_live_feeds(spark, tmp_path):
    rng = random.Random(3)
    # Spark's first watermark is 0, so times start later.
    readings = [(f"s{k % 3}", 1000 * rng.randint(100, 160), None if k % 9 == 0 else float(k), k) for k in range(200)]
    switches = [(f"s{k % 4}", None if k == 5 else 1000 * rng.randint(0, 9), 1000 * rng.randint(100, 160), k)
                for k in range(24)]
    ends = ("end", FAR_MS, None, 1000), ("end", 0, FAR_MS, 1000)
    src, src2, out, ck = (str(tmp_path / n) for n in ("src", "src2", "out", "ck"))
    for part in range(2):
        _land(spark, src, "sensor_readings", [readings[100 * part:100 * part + 100], *([[ends[0]]] if part else [])])
        _land(spark, src2, "sensor_switches", [switches[12 * part:12 * part + 12], *([[ends[1]]] if part else [])])
        live = gate.control_gate_stream(read_stream_table(spark, src, "sensor_readings"),
                                        read_stream_table(spark, src2, "sensor_switches"), delay_ms=60_000)
        _drain(live.writeStream.format("parquet").option("path", out).option("checkpointLocation", ck))
    expected = event_patterns.gate(spark.createDataFrame(readings, SCHEMAS["sensor_readings"]),
                                   spark.createDataFrame(switches, SCHEMAS["sensor_switches"])).collect()
    assert Counter(map(tuple, spark.read.parquet(out).collect())) == Counter(map(tuple, expected))
    assert 20 < len(expected) < 180


def test_readings_of_a_busy_sensor_pass_the_gate_in_several_tasks(spark, tmp_path):
    src, src2, out, ck = (str(tmp_path / n) for n in ("src", "src2", "out", "ck"))
    _land(spark, src, "sensor_readings", [[("busy", 1000 + k, 20.0, k) for k in range(300)], [("end", FAR_MS, None, 1000)]])
    _land(spark, src2, "sensor_switches", [[("busy", 99, 1100, 1)], [("end", 0, FAR_MS, 1000)]])
    live = gate.control_gate_stream(read_stream_table(spark, src, "sensor_readings"),
                                    read_stream_table(spark, src2, "sensor_switches"))
    _drain(live.writeStream.format("parquet").option("path", out).option("checkpointLocation", ck))
    passed = spark.read.parquet(out).where("id = 'busy'")
    assert sorted(r["timestamp"] for r in passed.collect()) == list(range(1100, 1200))
    assert passed.select(F.input_file_name()).distinct().count() > 1


def _state_rows(query) -> int:
    return query.recentProgress[0]["stateOperators"][0]["numRowsTotal"]


def _first_batch(spark, tmp_path, table, rows, stream):
    src, out, ck = (str(tmp_path / n) for n in ("src", "out", "ck"))
    _land(spark, src, table, [rows])
    query = (stream(read_stream_table(spark, src, table)).writeStream.format("parquet")
             .option("path", out).option("checkpointLocation", ck).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def test_many_orders_share_state(spark, tmp_path):
    orders = [(f"o{k}", "create", 1000, k) for k in range(3000)]
    query = _first_batch(spark, tmp_path, "order_events", orders, patterns.order_timeouts_stream)
    assert _state_rows(query) <= patterns.KEY_GROUPS


def test_many_users_share_state(spark, tmp_path):
    users = [(f"u{k}", None, "fail", 1000, k) for k in range(3000)]
    query = _first_batch(spark, tmp_path, "login_events", users, patterns.failures_stream)
    assert _state_rows(query) <= patterns.KEY_GROUPS


def test_interval_join_state_is_kept_per_time_slice(spark, tmp_path, capsys):
    c, b, out, ck = (str(tmp_path / n) for n in ("c", "b", "out", "ck"))
    _land(spark, c, "page_clicks", [[("u", "700", "click", "p", 1)]])
    _land(spark, b, "product_browses", [[("u", "650", "browse", "q", "1", 2)]])
    query = jobs.interval_join_stream(read_stream_table(spark, c, "page_clicks"),
                                      read_stream_table(spark, b, "product_browses"), out, ck
                                      ).trigger(availableNow=True).start()
    query.awaitTermination()
    query.explain()
    join = next(line for line in capsys.readouterr().out.splitlines() if "StreamingSymmetricHashJoin" in line)
    assert "user_id" in join.split("]")[0] and "_bucket" in join.split("]")[0]


def test_live_rankings_keep_one_count_per_item_and_pane(spark, tmp_path):
    views = [(1, item, 1, "pv", 3600 + item, item) for item in range(20)] * 3
    for name, job in (("top", jobs.hot_items_stream), ("log", jobs.hot_items_changelog_stream)):
        src, out, ck = (str(tmp_path / f"{name}-{n}") for n in ("src", "out", "ck"))
        _land(spark, src, "user_behavior", [views])
        _drain(job(read_stream_table(spark, src, "user_behavior"), out, ck))
        kept = spark.read.option("recursiveFileLookup", True).parquet(f"{ck}/panes")
        assert [tuple(r) for r in kept.groupBy("_pane", "_n").count().collect()] == [(3_600_000, 3, 20)]


def test_live_ranking_log_equals_batch(spark, tmp_path):
    views = [(s, item, 1, "pv", t, s) for s, (item, t) in enumerate(
        [(9, 100), (9, 200), (3, 400), (2, 4000), (1, 5000), (7, 9000), (7, 9100), (3, 12000)])]
    batch_dir = str(tmp_path / "batch")
    spark.createDataFrame(views, SCHEMAS["user_behavior"]).write.parquet(f"{batch_dir}/user_behavior.parquet")
    columns = ["window_end", "entered", "row_num", "item_id", "icount"]
    exp = flagship.hot_items_changelog(spark, batch_dir).select(*columns).collect()
    src, out, ck = (str(tmp_path / n) for n in ("src", "out", "ck"))
    for batch in (views[:4], views[4:], [(0, None, None, "pv", FAR_MS // 1000, 99)]):
        _land(spark, src, "user_behavior", [batch])
        _drain(jobs.hot_items_changelog_stream(read_stream_table(spark, src, "user_behavior"), out, ck))
    got = jobs.read_batches(spark, out, columns).collect()
    assert Counter(map(tuple, got)) == Counter(map(tuple, exp))


def test_live_early_counts_share_the_arrivals_of_a_batch(spark, tmp_path):
    from eventide.streaming import early

    rows = [("a", 95_000 + 700 * seq, 1.0, seq) for seq in range(50)]
    _land(spark, str(tmp_path / "in"), "sensor_readings", [rows])
    read = spark.sparkContext.accumulator(0)

    def counted(tables):
        for table in tables:
            read.add(len(table))
            yield table
    readings = read_stream_table(spark, str(tmp_path / "in"), "sensor_readings").mapInPandas(
        counted, SCHEMAS["sensor_readings"])
    _drain(early.early_results_event_time_stream(readings, *[str(tmp_path / d) for d in ("out", "state", "ck")]))
    # The watermark needs the row count, the largest time of each block, and the rows.
    assert read.value <= 4 * len(rows)

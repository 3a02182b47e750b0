"""Timer jobs against direct single-process models of their rules."""

from __future__ import annotations

from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventide.plans import timers

from . import models


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_anchored_matches_model(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    got = [tuple(r) for r in timers.anchored_window_count(spark, base).collect()]
    exp = models.anchored(pd.read_parquet(f"{base}/sensor_readings.parquet"))
    assert Counter(got) == Counter(exp)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rising_matches_model(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    got = [tuple(r) for r in timers.rising_alert(spark, base).collect()]
    exp = models.rising(pd.read_parquet(f"{base}/sensor_readings.parquet"))
    assert Counter(got) == Counter(exp)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_order_state_matches_model(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    got = [tuple(r) for r in timers.order_timeout_state(spark, base).collect()]
    exp = models.order_state(pd.read_parquet(f"{base}/order_events.parquet"))
    assert Counter(got) == Counter(exp)


def _ms(time) -> int:
    return int(pd.Timestamp(time).value // 10**6)


def _event_counts(df) -> Counter:
    return Counter((r["id"], _ms(r["window_end"]), r["emission"], r["seq"], r["count"], r["final"]) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_early_results_event_time_matches_model(spark, data_dir, folder):
    from eventide.plans import early

    base = f"{data_dir}/{folder}"
    exp = models.early_event_time(pd.read_parquet(f"{base}/sensor_readings.parquet"))
    assert _event_counts(early.early_results_event_time(spark, base)) == Counter(exp)


@pytest.mark.parametrize("seed", range(3))
def test_early_results_of_crowded_windows_match_model(spark, seed):
    """Made-up readings a few hundred milliseconds apart, some on whole seconds, some late."""
    import random

    from eventide.plans import early

    rng = random.Random(seed)
    rows, at = [], 95_000
    for seq in range(400):
        at += rng.choice([0, 1, 200, 999, 1000, 2500])
        late = rng.choice([0, 0, 0, 500, 12_000])
        rows.append((rng.choice(["a", "b", "c"]), rng.choice([at, at // 1000 * 1000, at // 10_000 * 10_000]) - late, seq))
    readings = spark.createDataFrame(rows, "id string, timestamp long, seq long")
    windows = early.window_counts(readings)
    got = early.emissions(windows).unionByName(early.last_counts(early.still_open(windows)))
    assert _event_counts(got) == Counter(models.early_event_time(readings.toPandas()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ranking_messages_match_model(spark, data_dir, folder):
    from eventide.plans import flagship

    base = f"{data_dir}/{folder}"
    got = Counter((_ms(r["window_end"]), *r[1:]) for r in flagship.hot_items_changelog(spark, base).collect())
    assert got == Counter(models.ranking_entries(pd.read_parquet(f"{base}/user_behavior.parquet")))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_hot_items_view_changelog_matches_model(spark, data_dir, folder):
    from eventide.plans import flagship

    base = f"{data_dir}/{folder}"
    df = flagship.hot_items_view_changelog(spark, base).toPandas()
    got = Counter((int(pd.Timestamp(r.window_end).value // 10**6), r.rank, r.item_id, r.views, r.seq)
                  for r in df.itertuples())
    exp = models.hot_items_changes(pd.read_parquet(f"{base}/user_behavior.parquet"))
    assert got == Counter(exp)


@pytest.mark.parametrize("batch", [1, 7, 10_000])
@pytest.mark.parametrize("span_gaps", [1, 3, 100])
def test_chains_carry_over_batches_and_spans(spark, monkeypatch, batch, span_gaps):
    """Made-up values in groups that span several Arrow batches."""
    import random

    from eventide.operators import chains

    monkeypatch.setattr(chains, "SPAN_GAPS", span_gaps)
    rng = random.Random(batch)
    values = {g: sorted(rng.sample(range(-500, top), 300)) for g, top in ((None, 3000), ("a", 0), ("b", 40_000))}
    values["c"] = [5]
    df = spark.createDataFrame([(g, v, None if v % 3 else 1 << 60) for g, vs in values.items() for v in vs],
                               "g string, v long, n long")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        for gap in (0, 10):
            exp = {(g, v, None if v % 3 else 1 << 60, start) for g, vs in values.items()
                   for v, start in zip(vs, models.chain_starts(vs, gap))}
            assert {tuple(r) for r in chains.with_chain_start(df, ["g"], "v", gap).collect()} == exp
        assert chains.with_chain_start(df.limit(0), ["g"], "v", 10).count() == 0
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_one_hot_group_is_spread_over_tasks(spark):
    from eventide.operators import chains

    df = spark.range(0, 400_000, 7).selectExpr("'hot' as g", "id as v")
    merging = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = chains.with_chain_start(df, ["g"], "v", 100).withColumn("task", F.spark_partition_id()).toPandas()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", merging)
    shares = found.groupby("task").size() / len(found)
    assert len(shares) > 2 and shares.max() < 0.6
    found = found.sort_values("v")
    assert found["chain_start"].tolist() == models.chain_starts(found["v"].tolist(), 100)


def test_order_state_long_chains(spark, tmp_path):
    """Made-up orders with long create/pay chains, late rows and copies."""
    import random

    from eventide.sources.tables import SCHEMAS

    rng = random.Random(7)
    rows, t, seq = [], 1_000_000, 0
    for order in ("o1", "o2", "o3"):
        for _ in range(300):
            t += rng.choice([500, 2_000, 4_000, 6_000, 12_000])
            seq += 1
            kind = rng.choice(["create", "create", "create", "pay", "cancel"])
            et = t - rng.choice([0, 0, 0, 30_000])
            rows.append((order, kind, et, seq))
            if rng.random() < 0.05:
                rows.append((order, kind, et, seq))
    base = str(tmp_path)
    spark.createDataFrame(rows, SCHEMAS["order_events"]).write.parquet(f"{base}/order_events.parquet")
    exp = Counter(models.order_state(pd.DataFrame(rows, columns=["order_id", "event_type",
                                                                 "event_time", "seq"])))
    assert Counter(tuple(r) for r in timers.order_timeout_state(spark, base).collect()) == exp


def test_blocks_stay_balanced_with_one_far_off_value(spark):
    from eventide.operators.arrival import BLOCK, range_blocks

    df = spark.range(20_000).selectExpr("if(id = 7, 4000000000000, id) as t")
    blocked, _ = range_blocks(df, "t", min_blocks=20)
    sizes = [r["count"] for r in blocked.groupBy(BLOCK).count().collect()]
    assert max(sizes) <= 2 * 20_000 / 20
    ends = blocked.groupBy(BLOCK).agg({"t": "min"}).orderBy(BLOCK).collect()
    assert [r[1] for r in ends] == sorted(r[1] for r in ends)


@pytest.mark.parametrize("blocks,ranges", [(20, 64), (300, 64), (300, 8)])
def test_blocks_stay_balanced_in_a_burst(spark, monkeypatch, blocks, ranges):
    from eventide.operators import arrival
    from eventide.operators.arrival import BLOCK, range_blocks

    monkeypatch.setattr(arrival, "MAX_RANGES", ranges)
    # 90 % of the rows come within a thousandth of the time.
    df = spark.range(60_000).selectExpr("if(id % 10 = 0, id * 1000, 30000000 + id) as t")
    blocked, count = range_blocks(df, "t", min_blocks=blocks)
    found = blocked.groupBy(BLOCK).agg(F.count("*").alias("n"), F.min("t"), F.max("t")).orderBy(BLOCK).collect()
    assert max(r.n for r in found) <= max(2 * 60_000 / blocks, 60_000 / ranges ** 2) and found[-1][0] < count
    assert all(a[3] < b[2] for a, b in zip(found, found[1:]))

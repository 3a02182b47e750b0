"""Rankings of sliding windows; all rows are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pandas as pd
import pytest

from eventide.operators.windows import contending_panes, pane_counts
from eventide.plans import flagship
from eventide.sources.tables import SCHEMAS

from . import models


@pytest.mark.parametrize("spread", [0.0, 1.5])
def test_hot_items_leaves_out_only_rare_items(spark, spread):
    chance = random.Random(7)
    ids = [None, *range(400)]
    rows = [(chance.choices(ids, [1 / (k + 1) ** spread for k in range(len(ids))])[0],
             chance.randrange(0, 3 * flagship.WINDOW_MS)) for _ in range(4000)]
    views = spark.createDataFrame(rows, "item_id long, ts_ms long")
    panes = pane_counts(views, ["item_id"], "ts_ms", flagship.SLIDE_MS)
    got = flagship.rank_panes(panes, "item_id").select("window_end_ms", "item_id", "views", "rank").collect()
    exp = flagship.rank_windows(flagship.views_per_window(views, "item_id"), "item_id").select(
        "window_end_ms", "item_id", "views", "rank").collect()
    assert Counter(map(tuple, got)) == Counter(map(tuple, exp))
    if spread:
        able = contending_panes(panes, "item_id", flagship.WINDOW_MS, flagship.SLIDE_MS, flagship.TOP)
        assert able.select("item_id").distinct().count() < panes.select("item_id").distinct().count() / 2


def shop_log(folder, n: int = 12_000):
    """A made-up log in which few items have most views; some rows are late or come twice."""
    chance = random.Random(11)
    ids = list(range(1, 301))
    chance.shuffle(ids)
    rows = []
    for seq in range(n):
        item = chance.choices(ids, [1 / (k + 1) ** 1.5 for k in range(len(ids))])[0]
        at = seq - chance.choice([0, 0, 0, 30, 5000])
        rows += [(seq % 9, item, None, chance.choice(["pv", "pv", "buy"]), 1_000_000 + at, seq)] * chance.choice([1, 1, 2])
    log = pd.DataFrame(rows, columns=["user_id", "item_id", "category_id", "behavior", "ts", "seq"])
    log["category_id"] = log["category_id"].astype("Int64")
    log.to_parquet(folder / "user_behavior.parquet", index=False)
    return log


def window_ms(time) -> int:
    return int(pd.Timestamp(time).value // 10**6)


def test_changelog_copies_few_items_to_windows(spark, tmp_path, monkeypatch):
    log, copied, copy = shop_log(tmp_path), [], flagship.counts_from_panes
    monkeypatch.setattr(flagship, "counts_from_panes", lambda panes, *a: copied.append(panes) or copy(panes, *a))
    found = flagship.hot_items_changelog(spark, str(tmp_path)).collect()
    assert Counter((window_ms(r[0]), *r[1:]) for r in found) == Counter(models.ranking_entries(log))
    assert copied[-1].select("item_id").distinct().count() < log["item_id"].nunique() / 2


def test_view_changelog_copies_few_items_to_windows(spark, tmp_path, monkeypatch):
    log, copied, totals = shop_log(tmp_path), [], flagship.views_by_block
    monkeypatch.setattr(flagship, "VIEWS_PER_BLOCK", 200)
    monkeypatch.setattr(flagship, "views_by_block", lambda panes: copied.append(panes) or totals(panes))
    found = flagship.hot_items_view_changelog(spark, str(tmp_path)).collect()
    assert Counter((window_ms(r[0]), *r[1:]) for r in found) == Counter(models.hot_items_changes(log))
    # Twelve windows hold each view.
    assert copied[-1].agg({"_n": "sum"}).first()[0] < 12 * (log["behavior"] == "pv").sum() * 0.9


@pytest.mark.parametrize("spread", [0.0, 1.5])
def test_ranking_in_sql_copies_pane_counts_to_windows(spark, tmp_path, spread):
    chance = random.Random(5)
    ids = [None, *range(200)]
    rows = [(chance.choices(ids, [1 / (k + 1) ** spread for k in range(len(ids))])[0], chance.choice(["pv", "pv", "buy", None]),
             chance.choice([None, *[chance.randrange(-5000, 9000)] * 20])) for _ in range(3000)]
    # Few items in the last windows, and rows that come twice.
    rows += [(7, "pv", 90_000), (None, "pv", 90_100), *rows[:500]]
    log = spark.createDataFrame([(1, item, None, kind, at, seq) for seq, (item, kind, at) in enumerate(rows)],
                                SCHEMAS["user_behavior"])
    log.write.parquet(f"{tmp_path}/user_behavior.parquet")
    got = flagship.hot_items_sql(spark, str(tmp_path))
    views = flagship.page_views(log).where("ts_ms is not null")
    exp = flagship.rank_windows(flagship.views_per_window(views, "item_id"), "item_id").select(
        "item_id", "views", flagship.ms_to_ts("window_end_ms"), "rank")
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, exp.collect()))
    # What is copied to the windows has been counted before.
    assert "Aggregate" in got._jdf.queryExecution().optimizedPlan().toString().rsplit("Expand", 1)[1]

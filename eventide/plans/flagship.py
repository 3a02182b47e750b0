"""Hot items: the most viewed items per sliding hour of the shop log.

Page views (behaviour exactly ``'pv'``) are counted per item in 1 hour
windows that start every 5 minutes, and each window keeps its three most
viewed items (ties to the lower id).  The same ranking is offered keyed by
category, as SQL text, and as a printable report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.arrival import BLOCK, MAX_RANGES, range_blocks
from eventide.operators.ranking import top_n
from eventide.operators.statemachines import RankingEntries, Standings, TopNChanges, ordered_scan
from eventide.operators.windows import (
    LEADERS, contending_panes, counts_from_panes, leading_keys, ms_to_ts, of_keys, pane_counts, reaching_panes,
    sliding_count_by_panes)
from eventide.sources.tables import read_table

WINDOW_MS = 3_600_000
SLIDE_MS = 300_000
TOP = 3
# Arrivals that are replayed together.
VIEWS_PER_BLOCK = 10_000


def page_views(behavior: DataFrame) -> DataFrame:
    """Rows that are page views, with event time in epoch milliseconds.

    The comparison is exact: ``'PV'`` and ``'pv '`` are dirty variants, not
    views.
    """
    return (behavior.where(F.col("behavior") == F.lit("pv"))
            .select("item_id", "category_id", "user_id", "seq",
                    (F.col("ts") * 1000).alias("ts_ms")))


def views_per_window(views: DataFrame, key: str, size_ms: int = WINDOW_MS,
                     slide_ms: int = SLIDE_MS, out: str = "views") -> DataFrame:
    """Views per ``key`` and sliding window, with ``window_end_ms``."""
    return sliding_count_by_panes(views.select(key, "ts_ms"), [key], "ts_ms",
                                  size_ms, slide_ms, out)


def rank_windows(counts: DataFrame, key: str, n: int = TOP,
                 value: str = "views") -> DataFrame:
    """Top ``n`` keys per window end by ``value`` descending, lower key first."""
    return top_n(counts, ["window_end_ms"], [F.col(value).desc(), F.col(key).asc()], n)


def rank_panes(panes: DataFrame, key: str, n: int = TOP) -> DataFrame:
    """:func:`rank_windows` of views counted per ``key`` and pane."""
    able = contending_panes(panes, key, WINDOW_MS, SLIDE_MS, n)
    return rank_windows(counts_from_panes(able, [key], WINDOW_MS, SLIDE_MS, "views"), key, n)


def hot_items(spark: SparkSession, base_dir: str, n: int = TOP) -> DataFrame:
    """Top ``n`` viewed items per 1 h window sliding by 5 min."""
    views = page_views(read_table(spark, base_dir, "user_behavior"))
    ranked = rank_panes(pane_counts(views, ["item_id"], "ts_ms", SLIDE_MS), "item_id", n)
    return ranked.select(ms_to_ts("window_end_ms").alias("window_end"),
                         "item_id", "views", F.col("rank").cast("int").alias("rank"))


def hot_categories(spark: SparkSession, base_dir: str, n: int = TOP) -> DataFrame:
    """Top ``n`` viewed categories per 1 h window sliding by 5 min; rows
    without a category are left out."""
    views = page_views(read_table(spark, base_dir, "user_behavior")).where(
        F.col("category_id").isNotNull())
    ranked = rank_panes(pane_counts(views, ["category_id"], "ts_ms", SLIDE_MS), "category_id", n)
    return ranked.select(ms_to_ts("window_end_ms").alias("window_end"),
                         "category_id", "views", F.col("rank").cast("int").alias("rank"))


def sliding_item_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """View count per item and sliding window: the counting stage alone."""
    views = page_views(read_table(spark, base_dir, "user_behavior"))
    return views_per_window(views, "item_id", out="count").select(
        "item_id", ms_to_ts("window_end_ms").alias("window_end"), "count")


# The ranking as one SQL statement over a registered view with an event-time
# column.  Spark's window(ts, size, slide) takes the size first.
#
# Views are counted per item and 5 minutes (a pane) before they are copied to the
# 12 windows that hold a pane, and only for items that can be ranked: the leading
# items of each pane give a number of views that a window's third place has at
# least, and an item with that many has a twelfth of them in one of its panes.
# With panes known not to be null, all uses of them share one scan and count.
HOT_ITEMS_SQL_TEXT = """
WITH panes AS (
  SELECT item_id, window.start AS pane, COUNT(*) AS views
  FROM {view}
  GROUP BY item_id, window(ts, '5 minutes')
  HAVING pane IS NOT NULL
),
leaders AS (
  SELECT DISTINCT MAX_BY(item_id, views) AS item_id
  FROM panes
  GROUP BY pane, PMOD(HASH(item_id), 32)
),
third_places AS (
  SELECT window_end, CASE WHEN COUNT(*) = 3 THEN MIN(icount) ELSE 0 END AS least
  FROM (
    SELECT window_end, icount,
           ROW_NUMBER() OVER (PARTITION BY window_end ORDER BY icount DESC) AS row_num
    FROM (
      SELECT item_id, window.end AS window_end, SUM(views) AS icount
      FROM panes LEFT SEMI JOIN leaders ON panes.item_id <=> leaders.item_id
      GROUP BY item_id, window(pane, '1 hour', '5 minutes')
    )
  )
  WHERE row_num <= 3
  GROUP BY window_end
),
pane_floors AS (
  SELECT pane, MIN(least) AS least
  FROM (
    SELECT least, EXPLODE(SEQUENCE(window_end - INTERVAL 1 HOUR, window_end - INTERVAL 5 MINUTES,
                                   INTERVAL 5 MINUTES)) AS pane
    FROM third_places
  )
  GROUP BY pane
),
contenders AS (
  SELECT DISTINCT item_id
  FROM panes JOIN pane_floors USING (pane)
  WHERE views * 12 >= least
)
SELECT item_id, icount, window_end, CAST(row_num AS INT) AS row_num
FROM (
  SELECT item_id, icount, window_end,
         ROW_NUMBER() OVER (PARTITION BY window_end
                            ORDER BY icount DESC, item_id ASC) AS row_num
  FROM (
    SELECT item_id, window.end AS window_end, SUM(views) AS icount
    FROM panes LEFT SEMI JOIN contenders ON panes.item_id <=> contenders.item_id
    GROUP BY item_id, window(pane, '1 hour', '5 minutes')
  )
)
WHERE row_num <= 3
"""


def hot_items_sql(spark: SparkSession, base_dir: str,
                  view: str = "page_views") -> DataFrame:
    """The hot-items ranking expressed as SQL text over a named view."""
    views = page_views(read_table(spark, base_dir, "user_behavior"))
    views.select("item_id", F.timestamp_millis("ts_ms").alias("ts")) \
        .createOrReplaceTempView(view)
    return spark.sql(HOT_ITEMS_SQL_TEXT.format(view=view))


REPORT_HEAD = "=" * 26
REPORT_FOOT = "=" * 27


def render_report(ranked: DataFrame) -> DataFrame:
    """One text report per window: a rule, the window end, one line per
    ranked item, a closing rule and two blank lines."""
    items = F.transform(
        F.array_sort(F.collect_list(F.struct(
            F.col("rank").alias("r"), F.col("item_id").alias("i"),
            F.col("views").alias("v")))),
        lambda s: F.format_string("No.%d:  item = %d  views = %d", s["r"], s["i"], s["v"]))
    # date_format renders in the session time zone; shift so the text is UTC.
    zone = ranked.sparkSession.conf.get("spark.sql.session.timeZone")
    end_utc = F.to_utc_timestamp("window_end", zone)
    lines = F.concat(
        F.array(F.lit(REPORT_HEAD),
                F.concat(F.lit("Time: "), F.date_format(end_utc, "yyyy-MM-dd HH:mm:ss.S"))),
        items,
        F.array(F.lit(REPORT_FOOT), F.lit(""), F.lit("")))
    return (ranked.groupBy("window_end")
            .agg(F.concat(F.array_join(lines, "\n"), F.lit("\n")).alias("report")))


def hot_items_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Printable top-three report per window."""
    return render_report(hot_items(spark, base_dir))


def entering_best(counts: DataFrame, n: int) -> DataFrame:
    """Per window and block of ids, the best ``n`` items of all earlier blocks, as ``top``."""
    group = ["window_end_ms", BLOCK]
    best = top_n(counts, group, [F.col("views").desc(), F.col("item_id").asc()], n)
    # Sorted by falling views, then by rising id.
    entry = F.struct((-F.col("views")).alias("less"), F.col("item_id").alias("item"))
    before = Window.partitionBy("window_end_ms").orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    return best.groupBy(*group).agg(F.collect_list(entry).alias("best")).select(
        *group, F.slice(F.array_sort(F.flatten(F.collect_list("best").over(before))), 1, n).alias("top"))


def ranking_messages(panes: DataFrame, n: int = TOP, closing: Column | None = None) -> DataFrame:
    """The add messages of a ranking that a window's items enter one by one.

    ``panes`` holds the views per item and pane, with the item's block of ids
    (:func:`id_blocks`); ``closing`` is a condition on ``window_end_ms``.
    The items of a window enter by rising id; whenever one of the numbers 1 to
    ``n`` then holds another item, a message tells which and with how many views.

    The best ``n`` items of each block are all that later blocks need to know, so
    the blocks are replayed side by side.  An item only takes part if it can beat
    what the leading items of earlier blocks have, which is known before counts
    are copied to the windows.
    """
    def per_window(part: DataFrame) -> DataFrame:
        counts = counts_from_panes(part, ["item_id", BLOCK], WINDOW_MS, SLIDE_MS, "views")
        return counts if closing is None else counts.where(closing)

    last = F.try_element_at("top", F.lit(n))["less"]
    leaders = of_keys(panes, "item_id", leading_keys(panes, "item_id", BLOCK))
    floors = entering_best(per_window(leaders), n).select(
        "window_end_ms", BLOCK, F.coalesce(-last, F.lit(0)).alias("_floor"))
    counts = per_window(reaching_panes(panes, "item_id", floors, WINDOW_MS, SLIDE_MS))
    group = ["window_end_ms", BLOCK]
    rivals = counts.join(entering_best(counts, n), group).where((F.size("top") < n) | (-F.col("views") <= last))
    messages = ordered_scan(rivals, group, ["item_id"], lambda key: RankingEntries(key[0], n),
                            "window_end_ms long, entered long, row_num int, item_id long, icount long",
                            columns=["item_id", "views", "top"])
    return messages.select(ms_to_ts("window_end_ms").alias("window_end"), "entered", "row_num", "item_id", "icount")


def id_blocks(rows: DataFrame) -> DataFrame:
    """Rows with their item's block of ids; all items of the first block enter a
    ranking, so it is a small share of them."""
    return range_blocks(rows, "item_id", rows_per_block=1 << 62, min_blocks=MAX_RANGES)[0]


def hot_items_changelog(spark: SparkSession, base_dir: str, n: int = TOP) -> DataFrame:
    """Every add message of the hot-items ranking as windows close, including
    numbers that a later item of the same window takes over."""
    views = id_blocks(page_views(read_table(spark, base_dir, "user_behavior")).select("item_id", "ts_ms"))
    return ranking_messages(pane_counts(views, ["item_id", BLOCK], "ts_ms", SLIDE_MS), n)


def views_by_block(panes: DataFrame) -> DataFrame:
    """Views ``c`` per window and item up to the end of each block of arrivals,
    and those before it (``enter``)."""
    earlier = Window.partitionBy("window_end_ms", "item_id").orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    return (panes.groupBy("window_end_ms", BLOCK, "item_id").agg(F.sum("_n").alias("_n"))
            .withColumn("enter", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
            .withColumn("c", F.col("enter") + F.col("_n")))


def standing_before(totals: DataFrame, n: int) -> DataFrame:
    """The ranking ``top`` that each window has when a block of arrivals begins."""
    group = ["window_end_ms", BLOCK]
    best = top_n(totals, group, [F.col("c").desc(), F.col("item_id").asc()], n)
    return ordered_scan(best, ["window_end_ms"], [BLOCK], lambda key: Standings(key[0], n, BLOCK),
                        f"window_end_ms long, {BLOCK} int, top array<struct<c:bigint,item:bigint>>",
                        columns=[BLOCK, "item_id", "c"])


def hot_items_view_changelog(spark: SparkSession, base_dir: str, n: int = TOP) -> DataFrame:
    """Every add message of a ranking kept up to date view by view: after each
    view (in arrival order), each rank of each of its windows whose
    (item, views) changed, including ranks that later views replace.

    Counts only grow, so the ranking before a block of arrivals follows from the
    best ``n`` of each earlier block, and the blocks are replayed in parallel.
    An item can only change a block's ranking if its count at the block's end
    reaches the ``n``-th place that held before the block.  The leading items
    alone give a floor for that place.  Items with too few views around a pane
    to reach it are left out before anything is copied to the windows.
    """
    views = page_views(read_table(spark, base_dir, "user_behavior")).select("item_id", "seq", "ts_ms")
    # Any item may rank when a window has just begun, so blocks are short.
    blocked, _ = range_blocks(views, "seq", VIEWS_PER_BLOCK)
    panes = pane_counts(blocked, ["item_id", BLOCK], "ts_ms", SLIDE_MS)
    grp = ["window_end_ms", BLOCK]
    ends = F.sequence(F.col("_pane") + SLIDE_MS, F.col("_pane") + WINDOW_MS, F.lit(SLIDE_MS))

    led = of_keys(panes, "item_id", leading_keys(panes, "item_id", F.pmod("item_id", F.lit(LEADERS))))
    floors = standing_before(views_by_block(led.withColumn("window_end_ms", F.explode(ends))), n).where(
        F.size("top") == n).select(
        BLOCK, F.struct("window_end_ms", F.element_at("top", n)["c"].alias("floor")).alias("floor"),
        F.explode(F.sequence(F.col("window_end_ms") - WINDOW_MS, F.col("window_end_ms") - SLIDE_MS,
                             F.lit(SLIDE_MS))).alias("_pane")).groupBy("_pane", BLOCK).agg(
        F.collect_list("floor").alias("floors"))
    # No window that holds the pane has more of the item's views than these.
    near = F.sum("_n").over(Window.partitionBy("item_id").orderBy("_pane").rangeBetween(
        SLIDE_MS - WINDOW_MS, WINDOW_MS - SLIDE_MS))
    beyond = F.transform(F.filter("floors", lambda f: f["floor"] > F.col("near")), lambda f: f["window_end_ms"])
    able = panes.withColumn("near", near).join(floors, ["_pane", BLOCK], "left").select(
        "item_id", BLOCK, "_n", F.explode(F.array_except(ends, F.coalesce(beyond, F.array().cast("array<bigint>"))))
        .alias("window_end_ms"))

    totals = views_by_block(able)
    carry = standing_before(totals, n)
    last = F.try_element_at("top", F.lit(n))
    may_rank = ((F.size("top") < n) | (F.col("c") > last["c"])
                | ((F.col("c") == last["c"]) & (F.col("item_id") <= last["item"])))
    active = totals.join(carry, grp).where(may_rank).groupBy(BLOCK, "item_id").agg(
        F.collect_list(F.struct("window_end_ms", "enter")).alias("windows"))
    own = F.filter("windows", lambda w: (w["window_end_ms"] > F.col("ts_ms"))
                   & (w["window_end_ms"] <= F.col("ts_ms") + WINDOW_MS))
    events = blocked.join(active, [BLOCK, "item_id"]).select(BLOCK, "item_id", "seq", F.inline(own)).select(
        *grp, "item_id", "enter", "seq", F.lit(None).cast("array<struct<c:bigint,item:bigint>>").alias("top"))
    start = carry.select(*grp, F.lit(0).cast("long").alias("item_id"), F.lit(0).cast("long").alias("enter"),
                         F.lit(-1).cast("long").alias("seq"), "top")
    changes = ordered_scan(events.unionByName(start), grp, ["seq", "item_id"],
                           lambda k: TopNChanges(k, n, ("window_end_ms", BLOCK)),
                           f"window_end_ms long, {BLOCK} int, rank int, item_id long, "
                           "views long, seq long",
                           columns=["item_id", "enter", "seq", "top"])
    return changes.select(ms_to_ts("window_end_ms").alias("window_end"), "rank", "item_id",
                          "views", "seq")


# Reference SQL (DuckDB dialect) for the ranking, used by the tests: each
# view at second t lies in the 12 windows ending at
# (t // 300 + i) * 300 for i = 1..12.
HOT_ITEMS_REFERENCE_SQL = """
WITH v AS (SELECT item_id, ts FROM user_behavior WHERE behavior = 'pv'),
w AS (SELECT item_id, (floor(ts / 300)::BIGINT + i) * 300 AS we
      FROM v, range(1, 13) r(i)),
c AS (SELECT item_id, we, count(*) AS views FROM w GROUP BY item_id, we),
r AS (SELECT *, row_number() OVER (PARTITION BY we ORDER BY views DESC, item_id) AS rn
      FROM c)
SELECT make_timestamp(we * 1000000) AS window_end, item_id, views, rn::INTEGER AS rank
FROM r WHERE rn <= 3
"""

HOT_CATEGORIES_REFERENCE_SQL = """
WITH v AS (SELECT category_id, ts FROM user_behavior
           WHERE behavior = 'pv' AND category_id IS NOT NULL),
w AS (SELECT category_id, (floor(ts / 300)::BIGINT + i) * 300 AS we
      FROM v, range(1, 13) r(i)),
c AS (SELECT category_id, we, count(*) AS views FROM w GROUP BY category_id, we),
r AS (SELECT *, row_number() OVER (PARTITION BY we ORDER BY views DESC, category_id) AS rn
      FROM c)
SELECT make_timestamp(we * 1000000) AS window_end, category_id, views, rn::INTEGER AS rank
FROM r WHERE rn <= 3
"""

SLIDING_ITEM_VIEWS_REFERENCE_SQL = """
WITH v AS (SELECT item_id, ts FROM user_behavior WHERE behavior = 'pv'),
w AS (SELECT item_id, (floor(ts / 300)::BIGINT + i) * 300 AS we
      FROM v, range(1, 13) r(i))
SELECT item_id, make_timestamp(we * 1000000) AS window_end, count(*) AS count
FROM w GROUP BY item_id, we
"""

HOT_ITEMS_SQL_REFERENCE_SQL = """
WITH v AS (SELECT item_id, ts FROM user_behavior WHERE behavior = 'pv'),
w AS (SELECT item_id, (floor(ts / 300)::BIGINT + i) * 300 AS we
      FROM v, range(1, 13) r(i)),
c AS (SELECT item_id, we, count(*) AS icount FROM w GROUP BY item_id, we),
r AS (SELECT *, row_number() OVER (PARTITION BY we ORDER BY icount DESC, item_id) AS rn
      FROM c)
SELECT item_id, icount, make_timestamp(we * 1000000) AS window_end, rn::INTEGER AS row_num
FROM r WHERE rn <= 3
"""

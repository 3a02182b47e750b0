"""Arrival-order building blocks: watermarks, clocks and keyed scans.

Spark has no arrival order, so every order-sensitive operator takes an
explicit order column (normally ``seq``, the feed's arrival position).

All scans here avoid two classic scaling traps:

* a window with no ``partitionBy`` (one task for the whole table), and
* a window partitioned by a business key alone (one task for a hot key).

Instead the order column's range is cut into *blocks* of bounded size.
Each block is scanned in parallel; a small per-block summary carries the
state of everything before the block (a prefix over at most a few thousand
summary rows per key), and is joined back.  The block count grows with the
row count, so a block stays roughly ``rows_per_block`` rows whatever the
scale, and a key holding a third of all rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "_blk"
DEFAULT_ROWS_PER_BLOCK = 500_000
# Ranges that are cut at quantiles in one step.
MAX_RANGES = 64


def _parallelism(df: DataFrame) -> int:
    try:
        return int(df.sparkSession.sparkContext.defaultParallelism)
    except Exception:
        return 8


def range_blocks(df: DataFrame, order_col: str,
                 rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
                 min_blocks: int | None = None) -> tuple[DataFrame, int]:
    """Add ``_blk``: ranges of ``order_col`` in ascending order, with about equally many rows each.

    Counts and quantiles size the blocks; no row reaches the driver.  The ranges
    between quantiles hold equally many rows even if most arrive in a burst.
    Where more than ``MAX_RANGES`` blocks are needed, each range is cut at its
    own quantiles, and what lies between those evenly.  Block ids rise with the
    order column, so "all earlier blocks" is a prefix of the block ids.
    """
    blocked, n_blocks, _ = _sized_blocks(df, order_col, rows_per_block, min_blocks)
    return blocked, n_blocks


def _sized_blocks(df: DataFrame, order_col: str, rows_per_block: int,
                  min_blocks: int | None = None) -> tuple[DataFrame, int, int]:
    """:func:`range_blocks`, and how many tasks the rows need at ``rows_per_block`` each.

    Where many rows share an order value there are fewer blocks than that.
    """
    def cuts(parts: int) -> Column:
        return F.percentile_approx(order_col, [k / parts for k in range(parts + 1)], 10_000).alias("ends")

    st = df.agg(cuts(MAX_RANGES), F.count(F.lit(1)).alias("n")).first()
    if min_blocks is None:
        min_blocks = 2 * _parallelism(df)
    n_blocks = max(1, min_blocks, -(-int(st["n"]) // rows_per_block))
    if st["ends"] is None:
        return df.withColumn(BLOCK, F.lit(0)), 1, n_blocks
    ranges = min(n_blocks, MAX_RANGES)
    ends = sorted({st["ends"][k * MAX_RANGES // ranges] for k in range(ranges + 1)})
    value, last = F.col(order_col), max(len(ends) - 2, 0)

    def within(low: int, high: int) -> Column:
        """The range of ``value`` among those from ``low`` to ``high``, found by halving."""
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(value < ends[middle + 1], within(low, middle)).otherwise(within(middle + 1, high))

    blocked = df.withColumn(BLOCK, F.coalesce(within(0, last), F.lit(0)))
    if n_blocks <= MAX_RANGES or not last:
        return blocked, last + 1, n_blocks
    finer = min(-(-n_blocks // ranges), MAX_RANGES)
    found = {r[BLOCK]: r["ends"] for r in blocked.where(value.isNotNull()).groupBy(BLOCK).agg(cuts(finer)).collect()}
    inner = [[*found.get(k, [ends[k]] * finer)[:finer]] for k in range(last + 1)]
    own = F.get(F.lit(inner), F.col(BLOCK))
    place = F.greatest(F.lit(0), F.size(F.filter(own, lambda cut: cut <= value)) - 1)
    blocked = blocked.withColumn(BLOCK, F.coalesce(F.col(BLOCK) * finer + place, F.lit(0)))
    parts = -(-n_blocks // (ranges * finer))
    if parts > 1:
        starts = [cut for part in inner for cut in part]
        widths = [max(float(b - a), 1e-9) for a, b in zip(starts, [*starts[1:], ends[-1]])]
        step = F.floor((value - F.get(F.lit(starts), F.col(BLOCK))) * parts / F.get(F.lit(widths), F.col(BLOCK)))
        blocked = blocked.withColumn(BLOCK, F.coalesce(
            F.col(BLOCK) * parts + F.greatest(F.lit(0), F.least(F.lit(parts - 1), step)), F.lit(0)).cast("int"))
    return blocked, (last + 1) * finer * parts, n_blocks


def prefix_max(df: DataFrame, order_col: str, value_col: str | Sequence[str],
               out_col: str | Sequence[str], inclusive: bool,
               rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """``out_col`` = max of ``value_col`` over all rows ordered before this one.

    ``inclusive=False`` takes rows with a strictly smaller order value (so
    redelivered copies sharing a position do not see each other);
    ``inclusive=True`` also takes rows sharing the position.  Null when no
    such row holds a value.  Several value columns (with as many output
    columns) are computed in the same pass.

    Plan: per-block maxima, an exclusive prefix over them (first over groups of
    1,000 blocks, then inside each group), joined back and combined with a
    running maximum inside each block.
    """
    values = [value_col] if isinstance(value_col, str) else list(value_col)
    outs = [out_col] if isinstance(out_col, str) else list(out_col)
    b, _ = range_blocks(df, order_col, rows_per_block)
    per_block = b.groupBy(BLOCK).agg(*[F.max(v).alias(f"_bmax{i}") for i, v in enumerate(values)])
    group = F.floor(F.col(BLOCK) / 1000).alias("_grp")
    earlier = Window.orderBy("_grp").rowsBetween(Window.unboundedPreceding, -1)
    groups = per_block.groupBy(group).agg(
        *[F.max(f"_bmax{i}").alias(f"_gmax{i}") for i in range(len(values))]).select(
        "_grp", *[F.max(f"_gmax{i}").over(earlier).alias(f"_gbefore{i}") for i in range(len(values))])
    within = Window.partitionBy("_grp").orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    before = per_block.withColumn("_grp", group).join(groups, "_grp").select(
        BLOCK, *[F.greatest(f"_gbefore{i}", F.max(f"_bmax{i}").over(within)).alias(f"_before{i}")
                 for i in range(len(values))])
    inner = (Window.partitionBy(BLOCK).orderBy(order_col)
             .rangeBetween(Window.unboundedPreceding, 0 if inclusive else -1))
    out = b.join(before, BLOCK, "left")
    for i, (v, o) in enumerate(zip(values, outs)):
        out = out.withColumn(o, F.greatest(F.col(f"_before{i}"), F.max(v).over(inner)))
    return out.drop(BLOCK, *[f"_before{i}" for i in range(len(values))])


def with_watermark_column(df: DataFrame, time_ms_col: str, delay_ms: int,
                          out_col: str = "wm", order_col: str = "seq") -> DataFrame:
    """The watermark each row meets on arrival.

    ``wm`` = largest ``time_ms_col`` among rows of *any* key that arrived
    strictly earlier (smaller ``order_col``), minus ``delay_ms``; null for the
    first arrival.  It never decreases along the order column.
    """
    out = prefix_max(df, order_col, time_ms_col, "_pmax", inclusive=False)
    return out.withColumn(out_col, F.col("_pmax") - F.lit(delay_ms)).drop("_pmax")


def with_arrival_clock(df: DataFrame, time_ms_col: str, out_col: str = "clock",
                       order_col: str = "seq") -> DataFrame:
    """The arrival clock of each row: the largest time seen up to and
    including its own arrival position (copies included)."""
    return prefix_max(df, order_col, time_ms_col, out_col, inclusive=True)


def _dealt(rows: DataFrame, keys: Sequence[str], blocks: int, tasks: int) -> DataFrame:
    """``rows`` dealt to ``tasks`` by surrogate keys and block.

    Constants are left out (a flag that is never set, an only block): with them
    Spark would not see that the rows already lie as a window on the keys needs them.
    """
    return rows.repartition(tasks, *keys[1::2], *([BLOCK] if blocks > 1 else []))


def _surrogate_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Replace each key by (is-null flag, value with nulls filled) so that
    null keys form a group of their own under plain equality: joins on
    these columns keep the partitioning the windows use, so no extra
    shuffle is needed."""
    out, names = df, []
    types = dict(df.dtypes)
    for i, k in enumerate(keys):
        filler = F.lit("") if types[k] == "string" else F.lit(0).cast(types[k])
        out = (out.withColumn(f"_kn{i}", F.col(k).isNull())
               .withColumn(f"_kv{i}", F.coalesce(F.col(k), filler)))
        names += [f"_kn{i}", f"_kv{i}"]
    return out, names


# ---------------------------------------------------------------------------
# Keyed running aggregates
# ---------------------------------------------------------------------------

_BLOCK_AGG = {
    "sum": F.sum,
    "min": F.min,
    "max": F.max,
    "count": F.count,
}


def keyed_running(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str],
                  specs: Sequence[tuple[str, str, Column]],
                  rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Per-row running aggregates per key, in ``order_cols`` order.

    ``specs`` holds ``(out_col, kind, expr)`` with kind one of ``sum``,
    ``min``, ``max``, ``count`` (non-null values), ``first`` (value of the
    key's first row), ``last_nonnull`` (latest non-null value) and
    ``concat`` (arrays concatenated in order; a null array adds nothing).
    The frame is "all rows of the key up to and including this row".

    Blocks are cut on ``order_cols[0]``; rows of one key and block form one
    window partition, and a per-(key, block) summary carries the state of
    earlier blocks.  The summary joins after the windows, so it is never sorted
    with the rows; a ``concat`` row only knows how much of its block's list it
    takes until then.  The row count sets the number of tasks, as sorted rows
    shrink too much in a shuffle for its size to tell what a task must hold.
    """
    df, keys = _surrogate_keys(df, list(keys))
    order_cols = list(order_cols)
    b, blocks, tasks = _sized_blocks(df, order_cols[0], rows_per_block)
    tmp = [f"_v{i}" for i in range(len(specs))]
    b = b.select("*", *[expr.alias(t) for t, (_, _, expr) in zip(tmp, specs)])
    if any(kind == "concat" for _, kind, _ in specs):
        # A few small rows make very long lists.
        tasks = max(tasks, 8 * _parallelism(df))
        b = _dealt(b, keys, blocks, tasks)
    order_struct = F.struct(*[F.col(c) for c in order_cols])

    summary_aggs = [F.lit(1).alias("_one")]
    for t, (_, kind, _) in zip(tmp, specs):
        if kind in _BLOCK_AGG:
            summary_aggs.append(_BLOCK_AGG[kind](t).alias(t))
        elif kind == "first":
            summary_aggs.append(
                F.min(F.struct(order_struct.alias("o"), F.col(t).alias("v")))["v"].alias(t))
        elif kind == "last_nonnull":
            # max over structs skips the nulls produced for null values.
            summary_aggs.append(F.max(F.when(
                F.col(t).isNotNull(),
                F.struct(order_struct.alias("o"), F.col(t).alias("v"))))["v"].alias(t))
        elif kind == "concat":
            # Block list in order: sort (order, array) pairs, then flatten.
            summary_aggs.append(F.flatten(F.transform(
                F.array_sort(F.collect_list(F.struct(
                    order_struct.alias("o"),
                    F.coalesce(F.col(t), F.array().cast(b.schema[t].dataType))
                    .alias("v")))),
                lambda s: s["v"])).alias(t))
        else:
            raise ValueError(f"unknown running kind {kind!r}")
    summary = b.groupBy(*keys, BLOCK).agg(*summary_aggs[1:])
    before = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(
        Window.unboundedPreceding, -1)
    carry_cols = [F.count(F.lit(1)).over(before).alias("_nprev")]
    for t, (_, kind, _) in zip(tmp, specs):
        if kind in ("sum", "count"):
            carry_cols.append(F.sum(t).over(before).alias("_c" + t))
        elif kind == "min":
            carry_cols.append(F.min(t).over(before).alias("_c" + t))
        elif kind == "max":
            carry_cols.append(F.max(t).over(before).alias("_c" + t))
        elif kind == "first":
            carry_cols.append(F.first(t).over(before).alias("_c" + t))
        elif kind == "last_nonnull":
            carry_cols.append(F.last(t, ignorenulls=True).over(before).alias("_c" + t))
        elif kind == "concat":
            # The list up to the end of this block, and its length before it.
            through = before.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            carry_cols.append(F.struct(
                F.coalesce(F.sum(F.size(t)).over(before), F.lit(0)).alias("before"),
                F.flatten(F.collect_list(t).over(through)).alias("items")).alias("_c" + t))
    # Dealt like the rows, so that the join leaves those in place.
    carry = _dealt(summary.select(*keys, BLOCK, *carry_cols), keys, blocks, tasks)

    run = (Window.partitionBy(*keys, BLOCK).orderBy(*order_cols)
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inside = []
    for t, (_, kind, _) in zip(tmp, specs):
        if kind in _BLOCK_AGG:
            value = _BLOCK_AGG[kind](t)
        elif kind == "first":
            value = F.first(t)
        elif kind == "last_nonnull":
            value = F.last(t, ignorenulls=True)
        else:  # concat
            value = F.sum(F.when(F.col(t).isNull(), 0).otherwise(F.size(t)))
        inside.append(value.over(run).alias("_in" + t))
    joined = _dealt(b, keys, blocks, tasks).select("*", *inside).join(carry, [*keys, BLOCK], "left")
    outs = []
    for t, (out, kind, _) in zip(tmp, specs):
        c, inb = F.col("_c" + t), F.col("_in" + t)
        if kind == "sum":
            val = F.when(c.isNull(), inb).when(inb.isNull(), c).otherwise(c + inb)
        elif kind == "count":
            val = F.coalesce(c, F.lit(0)) + inb
        elif kind == "min":
            val = F.least(c, inb)
        elif kind == "max":
            val = F.greatest(c, inb)
        elif kind == "first":
            val = F.when(F.coalesce(F.col("_nprev"), F.lit(0)) > 0, c).otherwise(inb)
        elif kind == "last_nonnull":
            val = F.coalesce(inb, c)
        else:  # concat
            val = F.slice(c["items"], F.lit(1), (c["before"] + inb).cast("int"))
        outs.append(val.alias(out))
    drop = [*tmp, *[side + t for t in tmp for side in ("_c", "_in")], "_nprev", BLOCK, *keys]
    return joined.select("*", *outs).drop(*drop)


# ---------------------------------------------------------------------------
# Keyed lag (and lead, by reversing the order)
# ---------------------------------------------------------------------------

def keyed_lag(df: DataFrame, keys: Sequence[str], order_cols: Sequence[Column | str],
              block_col: str, value: Column, depth: int, prefix: str = "_lag",
              descending: bool = False,
              rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Add ``{prefix}1 .. {prefix}{depth}``: ``value`` of the 1st..k-th row of
    the same key ordered before this row (null when there is none).

    With ``descending=True`` the order is reversed, which gives lead.
    Blocks are cut on ``block_col`` (the leading order column); the tail of
    each (key, block) -- at most ``depth`` rows -- is the only thing carried
    across blocks.  The row count sets the number of tasks.
    """
    df, keys = _surrogate_keys(df, list(keys))
    ocols = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    if descending:
        ocols_sorted = [c.desc() for c in ocols]
        ocols_rev = [c.asc() for c in ocols]
    else:
        ocols_sorted = [c.asc() for c in ocols]
        ocols_rev = [c.desc() for c in ocols]
    b, blocks, tasks = _sized_blocks(df, block_col, rows_per_block)
    b = _dealt(b.withColumn("_val", value), keys, blocks, tasks)
    w = Window.partitionBy(*keys, BLOCK).orderBy(*ocols_sorted)
    w_rev = Window.partitionBy(*keys, BLOCK).orderBy(*ocols_rev)
    x = b.withColumn("_rn_tail", F.row_number().over(w_rev))
    for i in range(1, depth + 1):
        x = x.withColumn(f"_in{i}", F.lag(F.struct(F.col("_val").alias("v")), i).over(w))
    x = x.withColumn("_rn", F.row_number().over(w))
    # Tail of each block: its last `depth` rows, nearest first.
    tails = (x.where(F.col("_rn_tail") <= depth)
             .groupBy(*keys, BLOCK)
             .agg(F.transform(
                 F.array_sort(F.collect_list(F.struct(
                     F.col("_rn_tail").alias("r"), F.col("_val").alias("v")))),
                 lambda s: s["v"]).alias("_tail")))
    # Rows before a block: the tails of the previous `depth` non-empty
    # blocks (each holds at least one row), nearest block first.
    block_order = F.col(BLOCK).asc() if descending else F.col(BLOCK).desc()
    prev = Window.partitionBy(*keys).orderBy(block_order).rowsBetween(1, depth)
    carried = _dealt(tails.select(
        *keys, BLOCK,
        F.flatten(F.collect_list("_tail").over(prev)).alias("_before")), keys, blocks, tasks)
    joined = x.join(carried, [*keys, BLOCK], "left")
    outs = []
    for i in range(1, depth + 1):
        # Row at distance i: inside the block when i < rn, else element
        # (i - rn + 1) of the carried list.
        from_before = F.try_element_at(
            F.col("_before"), (F.lit(i) - F.col("_rn") + 1).cast("int"))
        val = F.when(F.col("_rn") > i, F.col(f"_in{i}")["v"]).otherwise(from_before)
        outs.append(val.alias(f"{prefix}{i}"))
    drop = ["_val", "_rn_tail", "_rn", "_before", BLOCK, *keys,
            *[f"_in{i}" for i in range(1, depth + 1)]]
    return joined.select("*", *outs).drop(*drop)

"""Running totals over groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.tables import saved


def with_total_before(rows: DataFrame, group: str, order: list[str], value: Column, name: str) -> DataFrame:
    """``rows`` with ``name``: the sum of ``value`` over the earlier rows of the same ``group``.

    ``group`` holds no nulls.  Rows are dealt out by ranges, so a group that
    holds most rows is summed by many tasks; only one number per range and
    group is then put in order.  Rows equal in ``order`` follow each other in
    any order.
    """
    ranged = saved(rows.withColumn("__value", value).repartitionByRange(group, *order)
                   .withColumn("__range", F.spark_partition_id()), "ranges")
    before = (Window.unboundedPreceding, -1)
    totals = ranged.groupBy(group, "__range").agg(F.sum("__value").alias("__sum"))
    starts = totals.select(group, "__range", F.coalesce(F.sum("__sum").over(
        Window.partitionBy(group).orderBy("__range").rowsBetween(*before)), F.lit(0)).alias("__start"))
    within = F.sum("__value").over(Window.partitionBy(group, "__range").orderBy(*order).rowsBetween(*before))
    return (ranged.withColumn("__within", F.coalesce(within, F.lit(0))).join(starts, [group, "__range"])
            .select(*rows.columns, (F.col("__start") + F.col("__within")).alias(name)))

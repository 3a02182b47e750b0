"""Top-N rankings per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
          rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group under ``order`` (ties must be
    broken by ``order`` itself), numbered from 1 in ``rank_col``.

    ``row_number() <= n`` lets Spark insert a partial group limit before the
    shuffle, so each map task sends at most ``n`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= n))


def top_n_values(df: DataFrame, group: Sequence[str], value: str, n: int,
                 rank_col: str = "rank") -> DataFrame:
    """The ``n`` largest values of each group, keeping equal values."""
    return top_n(df.where(F.col(value).isNotNull()), group,
                 [F.col(value).desc()], n, rank_col)

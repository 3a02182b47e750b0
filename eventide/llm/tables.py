"""Shared plumbing: reading input tables, saving intermediates, running code over texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import new_run_dir

# Two rows agree in these columns only if their texts, and so their findings, are equal.
ROW = ["__id", "__hash"]


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table ``name`` below ``base_dir``."""
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Cuts the lineage: later steps read the files, so a lost executor costs a
    reread instead of a recomputation, and a result used twice is made once.
    """
    path = new_run_dir(df.sparkSession, name)
    (df.write.option("compression", "zstd").option("parquet.compression.codec.zstd.level", "6")
     .parquet(path))
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Inside, Spark deletes the shuffle files of every step as soon as the step is saved."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def with_row_key(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``docs`` with the columns ``ROW``; null texts count as empty."""
    return docs.withColumns({"__id": F.coalesce(F.col(key).cast("string"), F.lit("")),
                             "__hash": F.xxhash64(F.coalesce(F.col(text), F.lit("")))})


def map_texts(df: DataFrame, make: Callable[[], Callable[[bytes], tuple]], schema: str,
              text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """One output row per input row: the columns ``keep``, then what a function gives.

    ``make`` runs once per task and returns a function of one text's UTF-8
    bytes (a null text arrives as empty) that returns the values of ``schema``.
    """
    carried = [F.col(k) for k in keep]
    source = df.select(*carried, F.coalesce(F.col(text), F.lit("")).cast("binary").alias("__text"))
    fields = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*carried).schema]
                       + [schema])
    types = pa_types(df.sparkSession, schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = make()
        for batch in batches:
            if batch.num_rows:
                rows = [one(value.as_py()) for value in batch.column(len(keep))]
                made = [pa.array(values, type=kind)
                        for values, (_, kind) in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:len(keep)], *made], [*keep, *(name for name, _ in types)])

    return source.mapInArrow(run, fields)


def pa_types(spark: SparkSession, schema: str) -> list[tuple[str, pa.DataType]]:
    """Names and Arrow types of a schema text."""
    from pyspark.sql.pandas.types import to_arrow_type
    from pyspark.sql.types import _parse_datatype_string

    return [(f.name, to_arrow_type(f.dataType)) for f in _parse_datatype_string(schema)]

"""Readers of headerless sensor text files.

Two readers, both column expressions over a frame of raw lines (so they run
inside whole-stage codegen and on streams alike):

* :func:`parse_sensor_lines` -- a strict line parser with a quarantine: every
  line is either accepted as a typed reading or rejected, never dropped.
* :func:`csv_sensor_table` -- the lines read as CSV with a declared schema,
  quotes removed, unparseable lines skipped and counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASCII_SPACE_EDGES = "^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$"
INTEGER_TEXT = "^-?[0-9]+$"
DECIMAL_TEXT = "^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$"
READING_SCHEMA = "id STRING, timestamp BIGINT, temperature DOUBLE"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A text file (or folder) as one row per line, in column ``line``."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def _unquote(field: Column) -> Column:
    quoted = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    return F.when(quoted, field.substr(F.lit(2), F.length(field) - 2)).otherwise(field)


def _trimmed(fields: Column, i: int) -> Column:
    return F.regexp_replace(F.get(fields, i), ASCII_SPACE_EDGES, "")


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def parse_sensor_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Tag each line as an accepted reading or a rejected line.

    A line splits at every comma into exactly three fields, each trimmed of
    ASCII whitespace; the id may be wrapped in double quotes and must not be
    empty; the timestamp is an optional minus sign and digits fitting a
    BIGINT, kept as written; the temperature is a finite decimal number.
    Adds ``accepted`` (boolean), ``id``, ``timestamp`` and ``temperature``.
    """
    fields = F.split(F.col(line_col), ",", -1)
    x = (lines.withColumn("_n", F.size(fields))
         .withColumn("_f0", _trimmed(fields, 0)).withColumn("_f1", _trimmed(fields, 1))
         .withColumn("_f2", _trimmed(fields, 2)))
    x = (x.withColumn("id", _unquote(F.col("_f0")))
         .withColumn("timestamp", F.when(F.col("_f1").rlike(INTEGER_TEXT),
                                         F.col("_f1").try_cast("bigint")))
         .withColumn("temperature", F.when(F.col("_f2").rlike(DECIMAL_TEXT),
                                           F.col("_f2").try_cast("double"))))
    ok = ((F.col("_n") == 3) & (F.length("id") > 0) & F.col("timestamp").isNotNull()
          & _finite(F.col("temperature")))
    x = x.withColumn("accepted", F.coalesce(ok, F.lit(False)))
    typed = [F.when(F.col("accepted"), F.col(c)).alias(c) for c in ("id", "timestamp", "temperature")]
    return x.select(*[c for c in lines.columns], "accepted", *typed)


def accepted_readings(tagged: DataFrame) -> DataFrame:
    return tagged.where("accepted").select("line_no", "id", "timestamp", "temperature")


def quarantined_lines(tagged: DataFrame) -> DataFrame:
    return tagged.where(~F.col("accepted")).select("line_no", "line")


def csv_sensor_table(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines read as CSV rows of ``id STRING, timestamp BIGINT,
    temperature DOUBLE``: double quotes around a field are removed, fields
    are not trimmed, and a trailing carriage return ends the line.  Adds
    ``parsed`` (false for lines that are skipped)."""
    body = F.regexp_replace(F.col(line_col), "\\r$", "")
    outside_quotes = F.regexp_replace(body, '"[^"]*"', "")
    n_fields = F.size(F.split(outside_quotes, ",", -1))
    rec = F.from_csv(body, "id STRING, ts STRING, temp STRING",
                     {"mode": "PERMISSIVE", "nullValue": "\u0000", "emptyValue": ""})
    x = lines.select("*", n_fields.alias("_n"), rec.alias("_r"))
    ts_ok = F.col("_r.ts").rlike(INTEGER_TEXT)
    temp_ok = F.col("_r.temp").rlike(DECIMAL_TEXT)
    parsed = F.coalesce((F.col("_n") == 3) & ts_ok & temp_ok
                        & F.col("_r.ts").try_cast("bigint").isNotNull(), F.lit(False))
    return x.select(*lines.columns, parsed.alias("parsed"),
                    F.col("_r.id").alias("id"),
                    F.col("_r.ts").try_cast("bigint").alias("timestamp"),
                    F.col("_r.temp").try_cast("double").alias("temperature"))


def register_csv_table(lines: DataFrame, name: str) -> DataFrame:
    """Register the parsed rows under ``name`` with the declared schema."""
    t = csv_sensor_table(lines).where("parsed").select("id", "timestamp", "temperature")
    t.createOrReplaceTempView(name)
    return t


def skipped_report(lines: DataFrame) -> DataFrame:
    """One row: total lines, parsed lines and skipped lines."""
    t = csv_sensor_table(lines)
    return t.agg(F.count(F.lit(1)).alias("lines"),
                 F.sum(F.col("parsed").cast("long")).alias("parsed"),
                 F.sum((~F.col("parsed")).cast("long")).alias("skipped"))

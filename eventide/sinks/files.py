"""File sinks: UTF-8 text part files in hourly folders, and console output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import new_run_dir

HOUR_FOLDER_FORMAT = "yyyy-MM-dd--HH"


def write_text_hourly(df: DataFrame, line_col: str, out_dir: str,
                      clock: Column | None = None) -> None:
    """Write each value of ``line_col`` unchanged as one UTF-8 line, in
    automatically named part files grouped into one folder per hour of
    ``clock`` (writing time by default).

    The write goes through Spark's commit protocol: part files become
    visible only when the job commits, so no partial file is ever seen.
    """
    clock = clock if clock is not None else F.current_timestamp()
    (df.select(F.col(line_col).alias("value"),
               F.date_format(clock, HOUR_FOLDER_FORMAT).alias("hour"))
     .write.mode("append").option("lineSep", "\n").partitionBy("hour").text(out_dir))


def stream_text_hourly(df: DataFrame, line_col: str, out_dir: str, checkpoint: str):
    """Streaming form of :func:`write_text_hourly` (file sink, exactly once)."""
    return (df.select(F.col(line_col).alias("value"),
                      F.date_format(F.current_timestamp(), HOUR_FOLDER_FORMAT).alias("hour"))
            .writeStream.format("text").option("lineSep", "\n")
            .option("checkpointLocation", checkpoint).partitionBy("hour")
            .option("path", out_dir))


def write_branches(df: DataFrame, branch_col: str, out_dir: str) -> None:
    """Write every branch of a tagged frame to its own folder
    (``<out_dir>/<branch_col>=<value>``) in one pass over the input."""
    df.write.mode("overwrite").partitionBy(branch_col).parquet(out_dir)


def through_branches(df: DataFrame, branch_col: str, name: str) -> DataFrame:
    """``df`` delivered by :func:`write_branches` to a new folder of the job
    ``name`` below the shared root, and read back."""
    out_dir = new_run_dir(df.sparkSession, name)
    write_branches(df, branch_col, out_dir)
    return df.sparkSession.read.schema(df.schema).parquet(out_dir).select(*df.columns)


def read_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every part file below ``folder``; only ``\\n`` ends a line,
    so a carriage return inside a line is kept."""
    return (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
            .text(folder).select(F.col("value").alias("line")))


def print_rows(df: DataFrame, text_col: str) -> None:
    """Print each rendered row to the standard output of the task that
    holds it, as a console sink does (no row reaches the driver)."""
    def emit(rows):
        for r in rows:
            print(r[text_col])
    df.select(text_col).foreachPartition(emit)


def stream_console(df: DataFrame, checkpoint: str):
    return (df.writeStream.format("console").option("truncate", "false")
            .option("checkpointLocation", checkpoint))

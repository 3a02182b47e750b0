"""Jobs over the thermometer feed: selections, renderings, per-window
statistics and the user-defined-function surface.

Every job reads ``sensor_readings`` (``id, timestamp ms, temperature °F,
seq``) with its declared schema.  Ids compare as exact strings: the feed's
upper-cased or space-padded ids are different sensors.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import scalars as S
from eventide.functions import udfs as U
from eventide.operators import transforms as X
from eventide.operators.grouped import apply_sorted_groups
from eventide.operators.ranking import top_n_values
from eventide.operators.windows import (
    ms_to_ts, sliding_agg, tumbling_agg, tumbling_start_ms)
from eventide.session import new_run_dir
from eventide.sources import sensor_files as SF
from eventide.sinks.files import print_rows, through_branches
from eventide.sources.tables import read_table

FREEZING_F = 32.0


def _readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sensor_readings")


# --- projections and selections -------------------------------------------

def project_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per reading with its sensor id, unchanged."""
    return _readings(spark, base_dir).select("seq", "id")


def filter_rows(spark: SparkSession, base_dir: str, sensor: str = "sensor_1") -> DataFrame:
    """The readings of one sensor, all columns unchanged."""
    return X.filter_equals(_readings(spark, base_dir), "id", sensor).select(
        "id", "timestamp", "temperature", "seq")


def table_select_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Projection and predicate given as expression strings."""
    return _readings(spark, base_dir).selectExpr("id", "temperature").where(
        "id = 'sensor_1'")


SENSOR_1_SQL = "SELECT id, temperature FROM {view} WHERE id = 'sensor_1'"


def sql_select_filter(spark: SparkSession, base_dir: str,
                      view: str = "sensor_readings_view") -> DataFrame:
    """The same selection as SQL text over a named view."""
    _readings(spark, base_dir).createOrReplaceTempView(view)
    return spark.sql(SENSOR_1_SQL.format(view=view))


def table_from_stream(spark: SparkSession, base_dir: str,
                      view: str = "sensor_table") -> DataFrame:
    """Readings as a named table of ``(id, ts, temp)`` with ``ts`` as the
    event-time column, read back as an append-only result."""
    table = (_readings(spark, base_dir)
             .select("id", F.timestamp_millis("timestamp").alias("ts"),
                     F.col("temperature").alias("temp"))
             .withWatermark("ts", "0 seconds"))
    table.createOrReplaceTempView(view)
    return spark.table(view)


def console_render(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reading in its printable ``SensorReading(id,ts,temp)`` form, which
    the task that holds it also prints."""
    r = _readings(spark, base_dir)
    rendered = r.select("seq", S.reading_text("id", "timestamp", "temperature").alias("text"))
    print_rows(rendered, "text")
    return rendered


def freezing_alarm_side_output(spark: SparkSession, base_dir: str,
                               threshold: float = FREEZING_F) -> DataFrame:
    """Main branch: every reading.  Alarm branch: readings strictly below
    the threshold (null is no alarm).  Both from one pass."""
    r = _readings(spark, base_dir)
    out = X.with_side_output(r, F.col("temperature") < F.lit(threshold))
    return through_branches(out.select("branch", "seq", "id", "timestamp", "temperature"),
                            "branch", "freezing_alarm_side_output")


# --- two-input transforms -------------------------------------------------

def _switches(spark, base_dir):
    return read_table(spark, base_dir, "sensor_switches")


def co_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings and switches mapped to ``(side, seq, id, value)`` text rows."""
    return X.co_map(
        _readings(spark, base_dir), _switches(spark, base_dir),
        lambda l: l.select(F.lit("left").alias("side"), "seq", "id",
                           S.double_text("temperature").alias("value")),
        lambda r: r.select(F.lit("right").alias("side"), "seq", "id",
                           F.col("duration_ms").cast("string").alias("value")))


def co_flat_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reading twice and each switch once, as ``(side, seq, id, copy)``."""
    return X.co_flat_map(
        _readings(spark, base_dir), _switches(spark, base_dir),
        F.lit(2), F.lit(1),
        lambda l: l.select(F.lit("left").alias("side"), "seq", "id",
                           F.col("copy").cast("int").alias("copy")),
        lambda r: r.select(F.lit("right").alias("side"), "seq", "id",
                           F.col("copy").cast("int").alias("copy")))


def _add_one(batch: pd.DataFrame, res: dict) -> pd.DataFrame:
    return pd.DataFrame({
        "seq": batch["seq"],
        "value": (batch["duration_ms"] + 1).astype("Int64"),
        "task": pd.Series([res["task"]] * len(batch), dtype="int32"),
    })


def partition_transform(spark: SparkSession, base_dir: str) -> DataFrame:
    """``duration_ms + 1`` per switch, computed by a per-task function with
    setup and teardown; ``task`` is the index of the task that ran it."""
    sw = _switches(spark, base_dir).select("seq", "duration_ms")
    return U.per_task_transform(sw, _add_one, "seq long, value long, task int")


# --- functions ------------------------------------------------------------

HASH_OF_IDS_SQL = """
SELECT id, {fn}(id, {factor}) AS hash FROM (SELECT DISTINCT id FROM {view})
"""


def udf_scalar_hash(spark: SparkSession, base_dir: str, factor: int = 10,
                    view: str = "sensor_readings_view") -> DataFrame:
    """Registered string-hash function applied to every distinct id."""
    fn = U.register_hash_times(spark)
    _readings(spark, base_dir).createOrReplaceTempView(view)
    return spark.sql(HASH_OF_IDS_SQL.format(fn=fn, factor=factor, view=view))


def udaf_group_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean temperature per sensor from the mergeable (sum, count) accumulator."""
    U.register_mean_udaf(spark)
    return U.group_mean(_readings(spark, base_dir), ["id"], "temperature", "avg_temp")


def top2_per_key(spark: SparkSession, base_dir: str, n: int = 2) -> DataFrame:
    """The two highest temperatures per sensor, equal values kept."""
    r = _readings(spark, base_dir).select("id", "temperature")
    return top_n_values(r, ["id"], "temperature", n).select(
        "id", "temperature", F.col("rank").cast("int").alias("rank"))


# --- windows ----------------------------------------------------------------

def tumbling_avg(spark: SparkSession, base_dir: str, size_ms: int = 5_000) -> DataFrame:
    """Mean temperature per sensor and 5 s tumbling window."""
    r = _readings(spark, base_dir)
    out = tumbling_agg(r, ["id"], "timestamp", size_ms, U.mean_accumulator(F.col("temperature")))
    return out.select("id", ms_to_ts("window_start_ms").alias("window_start"),
                      ms_to_ts(F.col("window_start_ms") + size_ms).alias("window_end"),
                      U.mean_result().alias("avg_temp"))


def window_apply(df: DataFrame, keys: list[str], ts_ms: str, size_ms: int, fn,
                 schema: str) -> DataFrame:
    """Call ``fn(key, (start_ms, end_ms), rows)`` once per key and tumbling
    window with every row of it.  ``fn`` returns a dict (one row), a list
    of dicts or a pandas frame, with the columns of ``schema``.

    A group is one key's rows of one window, so its size is bounded by the
    key's rate times the window length, never by the table size.
    """
    def per_group(key, pdf: pd.DataFrame):
        start = int(key[-1])
        return fn(key[:-1], (start, start + size_ms), pdf)

    return apply_sorted_groups(
        df.withColumn("_wstart", tumbling_start_ms(ts_ms, size_ms)),
        [*keys, "_wstart"], per_group, schema)


MEAN_SCHEMA = "id string, window_end_ms long, avg_temp double, n long"


def mean_of_window(key, bounds, rows: pd.DataFrame) -> dict:
    """A window function: the mean temperature and the number of rows."""
    t = rows["temperature"]
    n_temp = int(t.count())
    return {"id": key[0], "window_end_ms": bounds[1],
            "avg_temp": float(t.sum()) / n_temp if n_temp else None,
            "n": len(rows)}


def window_apply_avg(spark: SparkSession, base_dir: str, size_ms: int = 5_000) -> DataFrame:
    """A caller's window function (here: the mean) over each sensor's rows
    of each 5 s window, given the window bounds."""
    r = _readings(spark, base_dir).select("id", "timestamp", "temperature")
    out = window_apply(r, ["id"], "timestamp", size_ms, mean_of_window, MEAN_SCHEMA)
    return out.select("id", ms_to_ts("window_end_ms").alias("window_end"), "avg_temp", "n")


def tumbling_min_max(spark: SparkSession, base_dir: str, size_ms: int = 5_000) -> DataFrame:
    """Min and max temperature per sensor and 5 s window, end in epoch ms."""
    r = _readings(spark, base_dir)
    out = tumbling_agg(r, ["id"], "timestamp", size_ms,
                       [F.min("temperature").alias("min"), F.max("temperature").alias("max")])
    return out.select("id", "min", "max", (F.col("window_start_ms") + size_ms).alias("endTs"))


def sliding_min(spark: SparkSession, base_dir: str, size_ms: int = 5_000,
                slide_ms: int = 2_000) -> DataFrame:
    """Min temperature per sensor over 5 s windows sliding by 2 s."""
    r = _readings(spark, base_dir).select("id", "timestamp", "temperature")
    out = sliding_agg(r, ["id"], "timestamp", size_ms, slide_ms,
                      [F.min("temperature").alias("min_temp")])
    return out.select("id", ms_to_ts("window_start_ms").alias("window_start"),
                      ms_to_ts(F.col("window_start_ms") + size_ms).alias("window_end"),
                      "min_temp")


def tumbling_count_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per sensor and 10 s window through expression strings; the
    window bounds are grouped on but not selected."""
    r = _readings(spark, base_dir).selectExpr(
        "id", "timestamp_millis(timestamp) AS ts")
    return (r.groupBy(F.col("id"), F.window("ts", "10 seconds"))
            .agg(F.expr("count(id)").alias("count"))
            .selectExpr("id", "count"))


COUNT_PER_TUMBLE_SQL = """
SELECT id, count(id) AS count
FROM {view}
GROUP BY id, window(ts, '10 seconds')
"""


def tumbling_count_sql(spark: SparkSession, base_dir: str,
                       view: str = "sensor_events") -> DataFrame:
    """The 10 s per-sensor count written in SQL over a view with an
    event-time column."""
    (_readings(spark, base_dir)
     .select("id", F.timestamp_millis("timestamp").alias("ts"), "temperature")
     .withWatermark("ts", "0 seconds")
     .createOrReplaceTempView(view))
    return spark.sql(COUNT_PER_TUMBLE_SQL.format(view=view))


def sensor_window_summary(spark: SparkSession, base_dir: str,
                          size_ms: int = 10_000) -> DataFrame:
    """Count, non-null count, min, max and mean per sensor and 10 s window,
    all from one aggregation."""
    r = _readings(spark, base_dir)
    out = tumbling_agg(r, ["id"], "timestamp", size_ms, [
        F.count(F.lit(1)).alias("n"), F.count("temperature").alias("n_temp"),
        F.min("temperature").alias("min_temp"), F.max("temperature").alias("max_temp"),
        *U.mean_accumulator(F.col("temperature"))])
    return out.select("id", ms_to_ts("window_start_ms").alias("window_start"),
                      ms_to_ts(F.col("window_start_ms") + size_ms).alias("window_end"),
                      "n", "n_temp", "min_temp", "max_temp", U.mean_result().alias("avg_temp"))


def event_time_reminders(spark: SparkSession, base_dir: str,
                         delay_ms: int = 10_000) -> DataFrame:
    """Follow-up reminders ``delay`` after each reading; equal (id, due)
    reminders are one.  In a bounded run every reminder fires at the end."""
    r = _readings(spark, base_dir)
    return r.select("id", (F.col("timestamp") + delay_ms).alias("due_ms")).distinct()


# --- reference SQL (DuckDB) for the tests ------------------------------------

PROJECT_MAP_REFERENCE_SQL = "SELECT seq, id FROM sensor_readings"
FILTER_ROWS_REFERENCE_SQL = """
SELECT id, timestamp, temperature, seq FROM sensor_readings WHERE id = 'sensor_1'"""
SENSOR_1_REFERENCE_SQL = "SELECT id, temperature FROM sensor_readings WHERE id = 'sensor_1'"
TABLE_FROM_STREAM_REFERENCE_SQL = """
SELECT id, epoch_ms(timestamp) AS ts, temperature AS temp FROM sensor_readings"""
FREEZING_REFERENCE_SQL = """
SELECT 'main' AS branch, seq, id, timestamp, temperature FROM sensor_readings
UNION ALL
SELECT 'alarm', seq, id, timestamp, temperature FROM sensor_readings WHERE temperature < 32.0"""
CO_FLAT_MAP_REFERENCE_SQL = """
SELECT 'left' AS side, seq, id, c::INTEGER AS copy FROM sensor_readings, range(1, 3) r(c)
UNION ALL
SELECT 'right', seq, id, 1 FROM sensor_switches"""
PARTITION_TRANSFORM_REFERENCE_SQL = "SELECT seq, duration_ms + 1 AS value FROM sensor_switches"
UDAF_GROUP_AVG_REFERENCE_SQL = """
SELECT id, avg(temperature) AS avg_temp FROM sensor_readings GROUP BY id"""
TOP2_REFERENCE_SQL = """
SELECT id, temperature, rn::INTEGER AS rank FROM (
  SELECT id, temperature, row_number() OVER (PARTITION BY id ORDER BY temperature DESC) AS rn
  FROM sensor_readings WHERE temperature IS NOT NULL) WHERE rn <= 2"""
TUMBLING_AVG_REFERENCE_SQL = """
SELECT id, epoch_ms(w) AS window_start, epoch_ms(w + 5000) AS window_end,
       avg(temperature) AS avg_temp
FROM (SELECT *, floor(timestamp / 5000)::BIGINT * 5000 AS w FROM sensor_readings)
GROUP BY id, w"""
WINDOW_APPLY_AVG_REFERENCE_SQL = """
SELECT id, epoch_ms(w + 5000) AS window_end, avg(temperature) AS avg_temp, count(*) AS n
FROM (SELECT *, floor(timestamp / 5000)::BIGINT * 5000 AS w FROM sensor_readings)
GROUP BY id, w"""
TUMBLING_MIN_MAX_REFERENCE_SQL = """
SELECT id, min(temperature) AS min, max(temperature) AS max, w + 5000 AS endTs
FROM (SELECT *, floor(timestamp / 5000)::BIGINT * 5000 AS w FROM sensor_readings)
GROUP BY id, w"""
SLIDING_MIN_REFERENCE_SQL = """
SELECT id, epoch_ms(s) AS window_start, epoch_ms(s + 5000) AS window_end,
       min(temperature) AS min_temp
FROM (SELECT *, (floor(timestamp / 2000)::BIGINT - k) * 2000 AS s
      FROM sensor_readings, range(0, 3) r(k))
WHERE s + 5000 > timestamp
GROUP BY id, s"""
TUMBLING_COUNT_REFERENCE_SQL = """
SELECT id, count(*) AS count
FROM sensor_readings GROUP BY id, floor(timestamp / 10000)::BIGINT"""
SENSOR_WINDOW_SUMMARY_REFERENCE_SQL = """
SELECT id, epoch_ms(w) AS window_start, epoch_ms(w + 10000) AS window_end,
       count(*) AS n, count(temperature) AS n_temp, min(temperature) AS min_temp,
       max(temperature) AS max_temp, avg(temperature) AS avg_temp
FROM (SELECT *, floor(timestamp / 10000)::BIGINT * 10000 AS w FROM sensor_readings)
GROUP BY id, w"""
EVENT_TIME_REMINDERS_REFERENCE_SQL = """
SELECT DISTINCT id, timestamp + 10000 AS due_ms FROM sensor_readings"""


# --- sensor text files ----------------------------------------------------------

def sensor_file_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted readings of the raw sensor lines; the same pass writes them and
    the rejected lines (the quarantine) to a folder each."""
    tagged = SF.parse_sensor_lines(read_table(spark, base_dir, "sensor_lines"))
    return SF.accepted_readings(through_branches(tagged, "accepted", "sensor_file_parse"))


SENSOR_1_CSV_SQL = "SELECT id, temperature FROM {view} WHERE id = 'sensor_1'"


def sensor_csv_table_filter(spark: SparkSession, base_dir: str,
                            view: str = "sensor_csv") -> DataFrame:
    """The raw lines registered as a CSV table with the declared schema, then
    ``id, temperature`` of sensor_1 -- here as SQL; :func:`csv_sensor_1_expr`
    gives the same rows through expressions.  How many lines were read, parsed
    and skipped is written to a table beside the job's other outputs."""
    lines = read_table(spark, base_dir, "sensor_lines")
    SF.skipped_report(lines).write.parquet(new_run_dir(spark, "sensor_csv_skipped"))
    SF.register_csv_table(lines, view)
    return spark.sql(SENSOR_1_CSV_SQL.format(view=view))


def csv_sensor_1_expr(spark: SparkSession, base_dir: str) -> DataFrame:
    """The CSV-table selection of sensor_1 written with expressions instead
    of SQL text; same rows as :func:`sensor_csv_table_filter`."""
    t = SF.csv_sensor_table(read_table(spark, base_dir, "sensor_lines"))
    return t.where("parsed").select("id", "temperature").where("id = 'sensor_1'")


_TRIM = "'^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$'"
_DEC = "'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?'"

SENSOR_FILE_PARSE_REFERENCE_SQL = f"""
WITH s AS (SELECT line_no, string_split(line, ',') AS f FROM sensor_lines),
t AS (SELECT line_no, regexp_replace(f[1], {_TRIM}, '', 'g') AS a,
             regexp_replace(f[2], {_TRIM}, '', 'g') AS b,
             regexp_replace(f[3], {_TRIM}, '', 'g') AS c
      FROM s WHERE len(f) = 3),
u AS (SELECT line_no, CASE WHEN length(a) >= 2 AND starts_with(a, '"') AND ends_with(a, '"')
                           THEN substring(a, 2, length(a) - 2) ELSE a END AS id, b, c FROM t)
SELECT line_no, id, b::BIGINT AS timestamp, c::DOUBLE AS temperature FROM u
WHERE id <> '' AND regexp_full_match(b, '-?[0-9]+') AND TRY_CAST(b AS BIGINT) IS NOT NULL
  AND regexp_full_match(c, {_DEC}) AND isfinite(TRY_CAST(c AS DOUBLE))"""

SENSOR_CSV_TABLE_FILTER_REFERENCE_SQL = f"""
WITH s AS (SELECT regexp_replace(line, '\\r$', '') AS l FROM sensor_lines),
t AS (SELECT l, string_split(l, ',') AS f FROM s
      WHERE len(string_split(regexp_replace(l, '"[^"]*"', '', 'g'), ',')) = 3),
u AS (SELECT CASE WHEN length(f[1]) >= 2 AND starts_with(f[1], '"') AND ends_with(f[1], '"')
                  THEN substring(f[1], 2, length(f[1]) - 2) ELSE f[1] END AS id,
             f[2] AS b, f[3] AS c FROM t)
SELECT id, c::DOUBLE AS temperature FROM u
WHERE id = 'sensor_1' AND regexp_full_match(b, '-?[0-9]+') AND TRY_CAST(b AS BIGINT) IS NOT NULL
  AND regexp_full_match(c, {_DEC})"""

"""Jobs over lines of free text: word counts, flat maps and '#'-splitting.

Words are the pieces of a line split at every single separator character;
trailing empty pieces are dropped, leading and inner ones are kept as the
empty word, and an empty line is one empty word.  Words compare exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import udfs as U
from eventide.functions.scalars import (
    ASCII_WHITESPACE_PATTERN, split_keep_leading, utf16_length)
from eventide.operators.arrival import keyed_running
from eventide.operators.transforms import repeat_rows
from eventide.operators.windows import ms_to_ts, tumbling_start_ms
from eventide.sources.tables import read_table

SINGLE_SPACE_PATTERN = " "


def _lines(spark, base_dir):
    return read_table(spark, base_dir, "text_lines")


def words(lines: DataFrame, pattern: str = ASCII_WHITESPACE_PATTERN,
          keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per word occurrence: ``keep`` columns, ``pos`` and ``word``.
    Null lines give no words."""
    return (lines.where(F.col("line").isNotNull())
            .select(*keep, F.posexplode(split_keep_leading("line", pattern)).alias("pos", "word"))
            .withColumn("pos", F.col("pos").cast("int")))


def running_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every word occurrence, how often that word has occurred so far,
    in (line, position) order.

    The running count is a keyed scan over line blocks, so a very frequent
    word is counted by many tasks, each carrying the count of earlier
    blocks.
    """
    w = words(_lines(spark, base_dir))
    r = keyed_running(w, ["word"], ["line_id", "pos"], [("count", "count", F.lit(1))])
    return r.select("line_id", "pos", "word", F.col("count").cast("long"))


def word_totals(lines: DataFrame, pattern: str = SINGLE_SPACE_PATTERN) -> DataFrame:
    """Occurrences per word over all lines (works on a stream too)."""
    return words(lines, pattern, keep=()).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total occurrences of each word, lines split at single spaces only."""
    return word_totals(_lines(spark, base_dir))


def tumbling_word_counts(lines: DataFrame, size_ms: int = 5_000) -> DataFrame:
    """Occurrences per word and tumbling window of the line's ``ts``."""
    w = words(lines, keep=("ts",))
    return (w.groupBy(tumbling_start_ms("ts", size_ms).alias("ws"), "word")
            .agg(F.count(F.lit(1)).alias("count"))
            .select(ms_to_ts("ws").alias("window_start"),
                    ms_to_ts(F.col("ws") + size_ms).alias("window_end"), "word", "count"))


def tumbling_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts per word and 5 s tumbling window of arrival time."""
    return tumbling_word_counts(_lines(spark, base_dir))


def flat_map_colors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each 'white' word once, each 'black' word twice, all others dropped."""
    w = words(_lines(spark, base_dir))
    times = F.when(F.col("word") == "white", 1).when(F.col("word") == "black", 2).otherwise(0)
    out = repeat_rows(w.where(F.col("word").isin("white", "black")), times)
    return out.select("line_id", "pos", F.col("copy").cast("int"), "word")


UDTF_SPLIT_SQL = "SELECT line_id, t.pos, t.word, t.length FROM {view}, LATERAL {fn}(line) t"
LATERAL_SPLIT_SQL = """
SELECT line_id, line AS s, t.pos, t.word, t.length
FROM {view} LEFT JOIN LATERAL {fn}(line) t ON true"""


def udtf_split(spark: SparkSession, base_dir: str, view: str = "text_lines_view") -> DataFrame:
    """The registered '#'-splitting table function applied to every line."""
    fn = U.register_hash_split(spark)
    _lines(spark, base_dir).createOrReplaceTempView(view)
    return spark.sql(UDTF_SPLIT_SQL.format(view=view, fn=fn))


def lateral_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Left lateral join of every line to its '#'-pieces; lines without
    pieces (only '#', or null) keep one row of nulls.

    Written as a generator over each row (``posexplode_outer``): a narrow
    step with no shuffle.  :func:`lateral_split_sql` is the same join in SQL
    text; Spark decorrelates that form into a distinct over the lines and a
    join back on the line text, which costs a shuffle of the texts.
    """
    lines = _lines(spark, base_dir)
    out = lines.select("line_id", F.col("line").alias("s"), F.posexplode_outer(
        split_keep_leading("line", "#")).alias("pos", "word"))
    return out.select("line_id", "s", F.col("pos").cast("int").alias("pos"), "word",
                      utf16_length("word").alias("length"))


def lateral_split_sql(spark: SparkSession, base_dir: str,
                      view: str = "text_lines_view") -> DataFrame:
    """:func:`lateral_split` through the registered table function in SQL."""
    fn = U.register_hash_split(spark)
    _lines(spark, base_dir).createOrReplaceTempView(view)
    return spark.sql(LATERAL_SPLIT_SQL.format(view=view, fn=fn))


# --- reference SQL (DuckDB) for the tests ------------------------------------

def _pieces_reference(pattern: str, extra: str = "") -> str:
    return f"""
WITH p AS (
  SELECT line_id, line{extra},
         unnest(string_split_regex(line, '{pattern}')) AS word,
         generate_subscripts(string_split_regex(line, '{pattern}'), 1) - 1 AS pos
  FROM text_lines WHERE line IS NOT NULL),
k AS (SELECT *, max(CASE WHEN word <> '' THEN pos END) OVER (PARTITION BY line_id) AS lastpos
      FROM p)
SELECT * FROM k WHERE line = '' OR pos <= lastpos"""


_WS = "[ \\t\\n\\x0B\\f\\r]"

RUNNING_WORD_COUNT_REFERENCE_SQL = f"""
WITH w AS ({_pieces_reference(_WS)})
SELECT line_id, pos::INTEGER AS pos, word,
       count(*) OVER (PARTITION BY word ORDER BY line_id, pos
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM w"""

WORD_COUNT_TOTALS_REFERENCE_SQL = f"""
WITH w AS ({_pieces_reference(' ')})
SELECT word, count(*) AS count FROM w GROUP BY word"""

TUMBLING_WORD_COUNT_REFERENCE_SQL = f"""
WITH w AS ({_pieces_reference(_WS, ', ts')})
SELECT epoch_ms(floor(ts / 5000)::BIGINT * 5000) AS window_start,
       epoch_ms(floor(ts / 5000)::BIGINT * 5000 + 5000) AS window_end, word, count(*) AS count
FROM w GROUP BY floor(ts / 5000)::BIGINT, word"""

FLAT_MAP_COLORS_REFERENCE_SQL = f"""
WITH w AS ({_pieces_reference(_WS)})
SELECT line_id, pos::INTEGER AS pos, c::INTEGER AS copy, word
FROM w, range(1, 3) r(c)
WHERE word = 'white' AND c = 1 OR word = 'black'"""

_UTF16_LEN = "(length(word) + length(regexp_replace(word, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')))"

UDTF_SPLIT_REFERENCE_SQL = f"""
WITH w AS ({_pieces_reference('#')})
SELECT line_id, pos::INTEGER AS pos, word, {_UTF16_LEN}::INTEGER AS length FROM w"""

LATERAL_SPLIT_REFERENCE_SQL = f"""
WITH w AS ({_pieces_reference('#')})
SELECT t.line_id, t.line AS s, w.pos::INTEGER AS pos, w.word, {_UTF16_LEN}::INTEGER AS length
FROM text_lines t LEFT JOIN w ON t.line_id = w.line_id"""

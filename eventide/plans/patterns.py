"""Event sequences per key: consecutive failed logins, order payment
timeouts, and a gate that forwards readings only while open.

A pattern over *adjacent* rows of a key is a lag/lead over the key's rows
in time order.  The lag is computed per (key, time block) with only the
block tails carried across blocks, so an account that fails constantly is
still matched by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.arrival import keyed_lag, keyed_running
from eventide.operators.windows import ms_to_ts, tumbling_start_ms
from eventide.sinks.files import through_branches
from eventide.sources.tables import read_table

FAIL_SPAN_MS = 10_000
PAY_WITHIN_MS = 5_000


def _is_fail(event_type):
    return event_type == F.lit("fail")


def consecutive_failures(spark: SparkSession, base_dir: str,
                         span_ms: int = FAIL_SPAN_MS) -> DataFrame:
    """Three adjacent 'fail' logins of a user spanning less than 10 s, with
    their IPs; matches overlap."""
    logins = read_table(spark, base_dir, "login_events")
    step = F.struct("event_type", "event_time", "seq", "ip")
    x = keyed_lag(logins, ["user_id"], ["event_time", "seq"], "event_time", step, 2,
                  prefix="_prev")
    first, second = F.col("_prev2"), F.col("_prev1")
    match = (_is_fail(F.col("event_type")) & _is_fail(second["event_type"])
             & _is_fail(first["event_type"])
             & (F.col("event_time") - first["event_time"] < span_ms))
    return (x.where(first.isNotNull() & match)
            .select("user_id", first["seq"].alias("first_seq"),
                    first["event_time"].alias("first_ms"), F.col("event_time").alias("last_ms"),
                    first["ip"].alias("ip1"), second["ip"].alias("ip2"), F.col("ip").alias("ip3")))


def order_statuses(orders: DataFrame, within_ms: int = PAY_WITHIN_MS) -> DataFrame:
    """Per 'create': 'paid' when the order's next row is a 'pay' less than
    ``within_ms`` later; 'timeout' at create + ``within_ms`` when no row
    comes in time; nothing when another event comes in time."""
    x = keyed_lag(orders, ["order_id"], ["event_time", "seq"], "event_time",
                  F.struct("event_type", "event_time"), 1, prefix="_next", descending=True)
    nxt = F.col("_next1")
    in_time = nxt.isNotNull() & (nxt["event_time"] - F.col("event_time") < within_ms)
    status = (F.when(~in_time, F.lit("timeout"))
              .when(nxt["event_type"] == F.lit("pay"), F.lit("paid")))
    at = F.when(~in_time, F.col("event_time") + within_ms).otherwise(nxt["event_time"])
    return (x.where(F.col("event_type") == F.lit("create"))
            .select("order_id", F.col("seq").alias("create_seq"), status.alias("status"),
                    at.alias("at_ms"), F.col("event_time").alias("create_ms"))
            .where(F.col("status").isNotNull()))


def order_timeout_pattern(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paid and timed-out orders from the create-then-pay pattern, written to a
    folder each."""
    s = order_statuses(read_table(spark, base_dir, "order_events"))
    return through_branches(s.select("order_id", "create_seq", "status", "at_ms"), "status", "order_timeout_pattern")


def order_outcomes_hourly(spark: SparkSession, base_dir: str,
                          size_ms: int = 3_600_000) -> DataFrame:
    """Paid and timed-out counts per hour of the create."""
    s = order_statuses(read_table(spark, base_dir, "order_events"))
    return (s.groupBy(tumbling_start_ms("create_ms", size_ms).alias("w"))
            .agg(F.sum((F.col("status") == "paid").cast("long")).alias("paid"),
                 F.sum((F.col("status") == "timeout").cast("long")).alias("timed_out"))
            .select(ms_to_ts("w").alias("window_start"), "paid", "timed_out"))


def gate(readings: DataFrame, switches: DataFrame) -> DataFrame:
    """Readings that arrive while their sensor's gate is open.

    A switch opens the gate at ``ts`` and closes it at ``ts + duration_ms``;
    a later switch never cancels an earlier close.  Per sensor, events sort
    by time with opens, then readings, then closes at equal times; a
    reading passes when the latest open-or-close before it is an open.
    This is an as-of lookup, computed as a "last non-null" scan.
    """
    sw = switches.where(F.col("duration_ms").isNotNull())
    opens = sw.select("id", F.col("ts").alias("_t"), F.lit(0).alias("_kind"),
                      F.lit(True).alias("_open"))
    closes = sw.select("id", (F.col("ts") + F.col("duration_ms")).alias("_t"),
                       F.lit(2).alias("_kind"), F.lit(False).alias("_open"))
    reads = readings.select("id", F.col("timestamp").alias("_t"), F.lit(1).alias("_kind"),
                            F.lit(None).cast("boolean").alias("_open"),
                            "seq", "timestamp", "temperature")
    events = reads.unionByName(opens, allowMissingColumns=True) \
        .unionByName(closes, allowMissingColumns=True)
    scanned = keyed_running(events, ["id"], ["_t", "_kind"],
                            [("_state", "last_nonnull", F.col("_open"))])
    return (scanned.where((F.col("_kind") == 1) & F.coalesce(F.col("_state"), F.lit(False)))
            .select("seq", "id", "timestamp", "temperature"))


def control_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings forwarded while a switch command holds their gate open."""
    return gate(read_table(spark, base_dir, "sensor_readings"),
                read_table(spark, base_dir, "sensor_switches"))


# --- reference SQL (DuckDB) for the tests ------------------------------------

CONSECUTIVE_FAILURES_REFERENCE_SQL = """
WITH l AS (
  SELECT *, lag(event_type, 1) OVER w AS t1, lag(event_type, 2) OVER w AS t2,
         lag(event_time, 2) OVER w AS e2, lag(seq, 2) OVER w AS s2,
         lag(ip, 1) OVER w AS ip_1, lag(ip, 2) OVER w AS ip_2
  FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY event_time, seq))
SELECT user_id, s2 AS first_seq, e2 AS first_ms, event_time AS last_ms,
       ip_2 AS ip1, ip_1 AS ip2, ip AS ip3
FROM l WHERE event_type = 'fail' AND t1 = 'fail' AND t2 = 'fail' AND event_time - e2 < 10000"""

_ORDER_STATUS_REFERENCE = """
WITH o AS (
  SELECT *, lead(event_type) OVER w AS nt, lead(event_time) OVER w AS ne
  FROM order_events WINDOW w AS (PARTITION BY order_id ORDER BY event_time, seq)),
s AS (
  SELECT order_id, seq AS create_seq, event_time AS create_ms,
         CASE WHEN ne IS NULL OR ne - event_time >= 5000 THEN 'timeout'
              WHEN nt = 'pay' THEN 'paid' END AS status,
         CASE WHEN ne IS NULL OR ne - event_time >= 5000 THEN event_time + 5000 ELSE ne END AS at_ms
  FROM o WHERE event_type = 'create')"""

ORDER_TIMEOUT_PATTERN_REFERENCE_SQL = _ORDER_STATUS_REFERENCE + """
SELECT order_id, create_seq, status, at_ms FROM s WHERE status IS NOT NULL"""

ORDER_OUTCOMES_HOURLY_REFERENCE_SQL = _ORDER_STATUS_REFERENCE + """
SELECT epoch_ms(floor(create_ms / 3600000)::BIGINT * 3600000) AS window_start,
       sum((status = 'paid')::INTEGER)::BIGINT AS paid,
       sum((status = 'timeout')::INTEGER)::BIGINT AS timed_out
FROM s WHERE status IS NOT NULL GROUP BY floor(create_ms / 3600000)::BIGINT"""

CONTROL_GATE_REFERENCE_SQL = """
WITH e AS (
  SELECT id, timestamp AS t, 1 AS kind, NULL::BOOLEAN AS open, seq, timestamp, temperature
  FROM sensor_readings
  UNION ALL
  SELECT id, ts, 0, true, NULL, NULL, NULL FROM sensor_switches WHERE duration_ms IS NOT NULL
  UNION ALL
  SELECT id, ts + duration_ms, 2, false, NULL, NULL, NULL
  FROM sensor_switches WHERE duration_ms IS NOT NULL),
s AS (SELECT *, last_value(open IGNORE NULLS) OVER (PARTITION BY id ORDER BY t, kind
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS st FROM e)
SELECT seq, id, timestamp, temperature FROM s WHERE kind = 1 AND st"""

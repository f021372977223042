"""Game event records from a message queue: typing, de-duplication, lateness,
item use and burst detection.

Record values are UTF-8 text with fields separated by exactly four spaces:
field 3 is the event code, 7 the user, 8 the item and 12 the payload time
``yyyy-MM-dd HH:mm:ss`` (UTC).  The record's ``timestamp`` column is the
broker arrival time.  Every transform here works on a static table and on a
streaming DataFrame alike.

Burst detection uses two clocks: windows follow *arrival*, while the spacing
of uses comes from the *payload* times.  With one clock the spacing test
would always pass.  Per (window, user) only ``count``, ``min`` and ``max``
are kept, so the state is three numbers instead of every timestamp, and a
user with a huge number of records is combined map-side like any other key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import decode_utf8, epoch_millis, field, field_count, iso_time, utc_day, utc_hour
from ..session import scratch_path
from ..sinks.parsed import Parsed, store_parsed
from ..sources.tables import read_table

FIELD_SEPARATOR = " {4}"
MIN_FIELDS = 13
ITEM_USE = "11"
# The protection potion whose fast use marks a cheating client.
PROTECTION_POTION = "疾风药剂"

WINDOW = "30 seconds"
SLIDE = "20 seconds"
MIN_USES = 5
MAX_GAP_MS = 10000


def split_value(records: DataFrame, value_col: str = "value") -> DataFrame:
    """Adds ``_f``: the decoded value split at every four-space separator."""
    return records.withColumn(
        "_f", F.split(decode_utf8(value_col), FIELD_SEPARATOR, -1))


def usable_records(records: DataFrame, value_col: str = "value") -> DataFrame:
    """Records with 13+ fields and a real payload time, typed.

    Columns: ``arrival, event_code, user_name, item, event_time``.
    """
    f = split_value(records.where(F.col(value_col).isNotNull()), value_col)
    typed = f.where(field_count("_f") >= MIN_FIELDS).select(
        F.col("timestamp").alias("arrival"),
        field("_f", 3).alias("event_code"),
        field("_f", 7).alias("user_name"),
        field("_f", 8).alias("item"),
        iso_time(field("_f", 12)).alias("event_time"))
    return typed.where(F.col("event_time").isNotNull())


def classify_records(records: DataFrame) -> Parsed:
    """Every record with ``status`` ok / null_value / short / bad_time and typed fields; only ok ones pass."""
    f = split_value(records)
    event_time = iso_time(field("_f", 12))
    status = (F.when(F.col("value").isNull(), F.lit("null_value"))
              .when(field_count("_f") < MIN_FIELDS, F.lit("short"))
              .when(event_time.isNull(), F.lit("bad_time"))
              .otherwise(F.lit("ok")))
    ok = F.col("status") == "ok"
    return Parsed(f.withColumn("status", status), ok, {
        "topic": F.col("topic"),
        "partition": F.col("partition"),
        "offset": F.col("offset"),
        "arrival": F.col("timestamp"),
        "status": F.col("status"),
        "event_code": F.when(ok, field("_f", 3)),
        "user_name": F.when(ok, field("_f", 7)),
        "item": F.when(ok, field("_f", 8)),
        "event_time": F.when(ok, event_time)}, records.columns)


def collapse_redeliveries(records: DataFrame) -> DataFrame:
    """``(message, copies, first_arrival, first_offset)`` per distinct value bytes."""
    first = F.min(F.struct(F.col("timestamp").alias("t"), F.col("offset").alias("o")))
    agg = records.where(F.col("value").isNotNull()).groupBy("value").agg(
        F.count(F.lit(1)).alias("copies"), first.alias("first"))
    return agg.select(decode_utf8("value").alias("message"), "copies",
                      F.col("first.t").alias("first_arrival"),
                      F.col("first.o").alias("first_offset"))


def arrival_delays(records: DataFrame, late_after_s: int = 60) -> DataFrame:
    """``(hour, records, late, early, max_delay_s)`` per payload hour."""
    u = usable_records(records)
    delay_us = F.unix_micros("arrival") - F.unix_micros("event_time")
    return u.groupBy(utc_hour("event_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(delay_us > late_after_s * 1000000, 1)).alias("late"),
        F.count(F.when(delay_us < 0, 1)).alias("early"),
        F.max(F.expr("(unix_micros(arrival) - unix_micros(event_time)) div 1000000"))
         .alias("max_delay_s"))


def count_daily_item_use(records: DataFrame) -> DataFrame:
    """``(day, item, uses, users)`` of item-use records by payload day."""
    u = usable_records(records).where(F.col("event_code") == ITEM_USE)
    return u.groupBy(utc_day("event_time").alias("day"), "item").agg(
        F.count(F.lit(1)).alias("uses"), F.count_distinct("user_name").alias("users"))


def item_uses(records: DataFrame, item: str = PROTECTION_POTION,
              arrival_col: str = "timestamp") -> DataFrame:
    """``(arrival, user_name, event_ms)`` of the uses of one item."""
    u = usable_records(records.withColumnRenamed(arrival_col, "timestamp")
                       if arrival_col != "timestamp" else records)
    return (u.where((F.col("event_code") == ITEM_USE) & (F.col("item") == item))
            .select("arrival", "user_name", epoch_millis("event_time").alias("event_ms")))


def window_stats(uses: DataFrame, window: str = WINDOW, slide: str = SLIDE) -> DataFrame:
    """``(window, user_name, n, first_ms, last_ms)`` per sliding arrival window."""
    return uses.groupBy(F.window("arrival", window, slide), "user_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("event_ms").alias("first_ms"),
        F.max("event_ms").alias("last_ms"))


def bursts_from_stats(stats: DataFrame, min_uses: int = MIN_USES,
                      max_gap_ms: int = MAX_GAP_MS) -> DataFrame:
    """``(window_start, window_end, user_name, n, gap_ms)`` for implausibly fast use.

    gap_ms is (last - first payload ms) divided by n (not n - 1), truncated.
    """
    gap = F.expr("(last_ms - first_ms) div n")
    return (stats.withColumn("gap_ms", gap)
            .where((F.col("n") >= min_uses) & (F.col("gap_ms") < max_gap_ms))
            .select(F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"),
                    "user_name", "n", "gap_ms"))


def find_bursts(records: DataFrame, item: str = PROTECTION_POTION, window: str = WINDOW,
                slide: str = SLIDE, min_uses: int = MIN_USES,
                max_gap_ms: int = MAX_GAP_MS) -> DataFrame:
    """Burst alerts over a table of records; every record counts, however late."""
    return bursts_from_stats(window_stats(item_uses(records, item), window, slide),
                             min_uses, max_gap_ms)


def alert_key() -> Column:
    """``<user>_<window end ms>``: a repeated alert has the same key."""
    return F.concat(F.col("user_name"), F.lit("_"), F.unix_millis("window_end").cast("string"))


def alert_key_values(alerts: DataFrame) -> DataFrame:
    """``(key, value)``: the alert's key -> gap in ms as text."""
    return alerts.select(alert_key().alias("key"), F.col("gap_ms").cast("string").alias("value"))


def summarize_offenders(alerts: DataFrame) -> DataFrame:
    """``(user_name, alerts, min_gap_ms, first_window_start)`` per alerted user."""
    return alerts.groupBy("user_name").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.min("gap_ms").alias("min_gap_ms"),
        F.min("window_start").alias("first_window_start"))


def hourly_item_use(uses: DataFrame, lateness: str = "10 minutes",
                    event_col: str = "event_time") -> DataFrame:
    """``(window_start, window_end, item, uses)`` in hourly event-time windows.

    On a stream the watermark trails the latest event time seen by
    ``lateness``; an hour closes once the watermark passes its end, its state
    is freed, and rows that arrive later for a closed hour are dropped.  A
    row behind the watermark whose hour is still open still counts.
    """
    watermarked = uses.withWatermark(event_col, lateness)
    counts = watermarked.groupBy(F.window(event_col, "1 hour"), "item") \
        .agg(F.count(F.lit(1)).alias("uses"))
    return counts.select(F.col("window.start").alias("window_start"),
                         F.col("window.end").alias("window_end"), "item", "uses")


def potion_uses_by_event_time(records: DataFrame) -> DataFrame:
    """Item-use records with their payload time, for the hourly event-time report."""
    return usable_records(records).where(F.col("event_code") == ITEM_USE) \
        .select("event_time", "item", "user_name", "arrival")


# Jobs over a folder of tables.

def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "game_stream")


def parse_game_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every game record, typed and tagged with its status; the unusable ones are stored as they came."""
    return store_parsed(classify_records(_records(spark, tables_dir)), scratch_path(spark, "game-records")).every()


def dedupe_game_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct message with its copies and first arrival."""
    return collapse_redeliveries(_records(spark, tables_dir))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late and early arrivals per payload hour."""
    return arrival_delays(_records(spark, tables_dir))


def daily_item_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item uses and distinct users per item and payload day."""
    return count_daily_item_use(_records(spark, tables_dir))


def detect_item_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows where a player used the potion implausibly fast."""
    return find_bursts(_records(spark, tables_dir))


def burst_alert_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Burst alerts as key-value pairs."""
    return alert_key_values(find_bursts(_records(spark, tables_dir)))


def burst_offenders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert windows, smallest gap and first alert per player."""
    return summarize_offenders(find_bursts(_records(spark, tables_dir)))


# Reference SQL (DuckDB dialect).

_RECORDS_SQL = """
    r AS (SELECT *, string_split_regex(try(decode(value)), ' {4}') AS f FROM game_stream)"""

FIELDS_SQL = _RECORDS_SQL + """,
    u AS (SELECT "timestamp" AS arrival, f[4] AS code, f[8] AS u, f[9] AS item,
                 CASE WHEN regexp_full_match(f[13],
                      '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                      THEN try_strptime(f[13], '%Y-%m-%d %H:%M:%S') END AS t
          FROM r WHERE value IS NOT NULL AND len(f) >= 13),
    ok AS (SELECT * FROM u WHERE t IS NOT NULL)"""

_ALERTS_SQL = f"""
    {FIELDS_SQL},
    uses AS (SELECT arrival, u, epoch_ms(t) AS ms FROM ok
             WHERE code = '11' AND item = '{PROTECTION_POTION}'),
    cand AS (SELECT u, ms, arrival,
                    unnest([epoch_ms(arrival) // 20000 * 20000,
                            epoch_ms(arrival) // 20000 * 20000 - 20000]) AS ws
             FROM uses),
    win AS (SELECT * FROM cand WHERE epoch_ms(arrival) < ws + 30000),
    stats AS (SELECT ws, u, count(*) AS n, (max(ms) - min(ms)) // count(*) AS gap_ms
              FROM win GROUP BY ws, u),
    alerts AS (SELECT make_timestamp(ws * 1000) AS window_start,
                      make_timestamp((ws + 30000) * 1000) AS window_end,
                      u AS user_name, n::BIGINT AS n, gap_ms::BIGINT AS gap_ms
               FROM stats WHERE n >= 5 AND gap_ms < 10000)"""

DETECT_ITEM_BURSTS_SQL = f"""
WITH {_ALERTS_SQL}
SELECT * FROM alerts
"""

BURST_ALERT_KEYS_SQL = f"""
WITH {_ALERTS_SQL}
SELECT user_name || '_' || CAST(epoch_ms(window_end) AS VARCHAR) AS key,
       CAST(gap_ms AS VARCHAR) AS value
FROM alerts
"""

BURST_OFFENDERS_SQL = f"""
WITH {_ALERTS_SQL}
SELECT user_name, count(*)::BIGINT AS alerts, min(gap_ms) AS min_gap_ms,
       min(window_start) AS first_window_start
FROM alerts GROUP BY user_name
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH {FIELDS_SQL},
d AS (SELECT date_trunc('hour', t) AS hour, epoch_us(arrival) - epoch_us(t) AS us FROM ok)
SELECT hour, count(*)::BIGINT AS records,
       count(*) FILTER (WHERE us > 60000000)::BIGINT AS late,
       count(*) FILTER (WHERE us < 0)::BIGINT AS early,
       max(CAST(trunc(us / 1000000) AS BIGINT)) AS max_delay_s
FROM d GROUP BY hour
"""

DAILY_ITEM_USE_SQL = f"""
WITH {FIELDS_SQL}
SELECT CAST(t AS DATE) AS day, item, count(*)::BIGINT AS uses, count(DISTINCT u)::BIGINT AS users
FROM ok WHERE code = '11' GROUP BY 1, 2
"""

PARSE_GAME_STREAM_SQL = f"""
WITH {_RECORDS_SQL},
s AS (SELECT *, CASE WHEN value IS NULL THEN 'null_value'
                     WHEN len(f) < 13 THEN 'short'
                     WHEN NOT regexp_full_match(f[13],
                          '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                          OR try_strptime(f[13], '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_time'
                     ELSE 'ok' END AS status FROM r)
SELECT topic, "partition", "offset", "timestamp" AS arrival, status,
       CASE WHEN status = 'ok' THEN f[4] END AS event_code,
       CASE WHEN status = 'ok' THEN f[8] END AS user_name,
       CASE WHEN status = 'ok' THEN f[9] END AS item,
       CASE WHEN status = 'ok' THEN try_strptime(f[13], '%Y-%m-%d %H:%M:%S') END AS event_time
FROM s
"""

DEDUPE_GAME_STREAM_SQL = """
SELECT decode(value) AS message, count(*)::BIGINT AS copies,
       min("timestamp") AS first_arrival,
       arg_min("offset", ("timestamp", "offset")) AS first_offset
FROM game_stream WHERE value IS NOT NULL GROUP BY value
"""

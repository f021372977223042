"""Game-server log: typed events and the daily product KPIs.

Lines are ``code|time|ip|user|role|gender|level|flag|money/800000000`` with a
localized time such as ``2024年3月5日,星期二,9:05:07``.  A line is *valid* for
the KPIs when it has at least 4 fields and its time parses; its day is the
UTC date of that time.  Codes are compared as text: ``1`` register, ``2``
login.  Users are compared verbatim (case and trailing spaces matter).

Per-user work is pre-aggregated to one row per (user, day) before any join,
so a user with a huge number of lines never reaches a join as a hot key.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import (field, field_count, int_or_null, localized_time,
                         split_fields, utc_day)
from ..operators.sketches import approx_distinct
from ..session import scratch_path
from ..sinks.parsed import Parsed, store_parsed
from ..sources.tables import read_table

REGISTER = "1"
LOGIN = "2"
LEVEL_UP = "4"
ITEM_USE = "11"


def parse_game_log(lines: DataFrame, line_col: str = "line") -> Parsed:
    """Typed events; lines with fewer than 4 fields are rejected."""
    f = F.col("_f")
    money_text = F.substring_index(field(f, 8), "/", 1)
    return Parsed(lines.withColumn("_f", split_fields(line_col, "|")), field_count(f) >= 4, {
        "event_code": field(f, 0),
        "event_time": localized_time(field(f, 1)),
        "ip": field(f, 2),
        "user_name": field(f, 3),
        "role": field(f, 4),
        "gender": field(f, 5),
        "level": int_or_null(field(f, 6), "int"),
        "money": F.when(money_text.rlike(r"^[0-9]+\z"), money_text.try_cast("bigint"))}, [line_col])


def valid_events(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(day, event_time, event_code, user_name)`` of the lines the KPIs count."""
    f = split_fields(line_col, "|")
    rows = lines.select(f.alias("f")).where(field_count("f") >= 4).select(
        field("f", 0).alias("event_code"),
        localized_time(field("f", 1)).alias("event_time"),
        field("f", 3).alias("user_name"))
    return rows.where(F.col("event_time").isNotNull()) \
        .withColumn("day", utc_day("event_time"))


def in_period(events: DataFrame, start: datetime.date, days: int) -> DataFrame:
    """The events from midnight (UTC) of ``start`` up to, not including, midnight ``days`` later."""
    first = datetime.datetime.combine(start, datetime.time(), datetime.timezone.utc)
    at = F.unix_seconds("event_time")
    return events.where((at >= int(first.timestamp())) & (at < int(first.timestamp()) + days * 86400))


def _is(code: str) -> Column:
    return F.col("event_code") == code


def is_active() -> Column:
    """Whether an event is a registration or a login."""
    return F.col("event_code").isin(REGISTER, LOGIN)


def count_daily_new_users(events: DataFrame) -> DataFrame:
    """``(day, new_users)``: register lines per day, repeats counted."""
    return events.groupBy("day").agg(F.count(F.when(_is(REGISTER), 1)).alias("new_users"))


def count_daily_active_users(events: DataFrame) -> DataFrame:
    """``(day, active_users)``: distinct users who registered or logged in."""
    return events.groupBy("day").agg(
        F.count_distinct(F.when(is_active(), F.col("user_name"))).alias("active_users"))


def per_user_day(events: DataFrame) -> DataFrame:
    """One row per (day, user): register lines, and whether they logged in / were active."""
    return events.groupBy("day", "user_name").agg(
        F.count(F.when(_is(REGISTER), 1)).alias("registers"),
        F.max(_is(LOGIN)).alias("logged_in"),
        F.max(is_active()).alias("active"))


def _login_on_later_day(lag_days: int) -> Column:
    """Whether the same user logged in exactly ``lag_days`` after this row's day.

    Rows are one per (user, day); a range frame on the day number looks at
    the user's row ``lag_days`` later, if any.  The window is partitioned by
    user, so a user's rows (at most one per calendar day) meet in one task
    without any self-join.
    """
    w = (Window.partitionBy("user_name").orderBy(F.unix_date("day"))
         .rangeBetween(lag_days, lag_days))
    return F.coalesce(F.max(F.col("logged_in").cast("int")).over(w), F.lit(0)) == 1


def daily_kpis(events: DataFrame, lag_days: int = 1) -> DataFrame:
    """``(day, new_users, active_users, retained, retention_rate)`` in one pass.

    ``retained`` counts the day's register lines whose user has a login on the
    day ``lag_days`` later.  Everything comes from one (user, day) aggregate
    of one scan.
    """
    ud = per_user_day(events).withColumn("returned", _login_on_later_day(lag_days))
    out = ud.groupBy("day").agg(
        F.sum("registers").cast("long").alias("new_users"),
        F.count(F.when(F.col("active"), 1)).alias("active_users"),
        F.sum(F.when(F.col("returned"), F.col("registers")).otherwise(0))
         .cast("long").alias("retained"))
    return out.withColumn(
        "retention_rate",
        F.when(F.col("new_users") > 0, F.col("retained") / F.col("new_users")))


def retention_curve(events: DataFrame, max_lag: int = 7) -> DataFrame:
    """``(day, lag, new_users, retained, retention_rate)`` for lags 1..max_lag.

    One (user, day) aggregate; for every lag a range-frame window tells
    whether the user logged in that many days later.  Days that have register
    lines get a row for every lag, 0 retained when nobody returned.
    """
    ud = per_user_day(events)
    flags = [_login_on_later_day(k).alias(f"back_{k}") for k in range(1, max_lag + 1)]
    marked = ud.select("day", "registers", *flags)
    sums = [F.sum(F.when(F.col(f"back_{k}"), F.col("registers")).otherwise(0))
            .alias(f"r_{k}") for k in range(1, max_lag + 1)]
    per_day = marked.groupBy("day").agg(F.sum("registers").alias("new_users"), *sums) \
        .where(F.col("new_users") > 0)
    lags = F.array(*[F.struct(F.lit(k).alias("lag"), F.col(f"r_{k}").alias("retained"))
                     for k in range(1, max_lag + 1)])
    out = per_day.select("day", F.col("new_users").cast("long").alias("new_users"),
                         F.explode(lags).alias("x"))
    return out.select("day", F.col("x.lag").cast("int").alias("lag"), "new_users",
                      F.col("x.retained").cast("long").alias("retained"),
                      (F.col("x.retained") / F.col("new_users")).alias("retention_rate"))


def count_events_per_code_per_day(events: DataFrame) -> DataFrame:
    """``(day, event_code, events, users)``."""
    return events.groupBy("day", "event_code").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_name").alias("users"))


def count_rolling_active_users(events: DataFrame, window_days: int = 7) -> DataFrame:
    """``(day, active_users_7d)``: distinct active users in the window ending on day.

    An active day puts its user into the window until the user's next active
    day or the window's end, whichever is first.  These entries and exits are
    counted per day, and a running sum over the days gives the users inside.
    Days with valid lines but no active user in reach give 0.
    """
    per_user = events.groupBy("user_name", "day").agg(F.max(is_active()).alias("active"))
    following = F.min(F.when(F.col("active"), F.col("day"))).over(
        Window.partitionBy("user_name").orderBy("day").rowsBetween(1, Window.unboundedFollowing))
    leaves = F.least(following, F.date_add("day", window_days))
    change = [F.struct(F.col("day").alias("day"), F.col("active").cast("int").alias("by"), F.lit(True).alias("seen")),
              F.struct(F.col("leaves").alias("day"), (-F.col("active").cast("int")).alias("by"), F.lit(False).alias("seen"))]
    per_day = (per_user.withColumn("leaves", leaves).select(F.explode(F.array(*change)).alias("c"))
               .groupBy(F.col("c.day").alias("day")).agg(F.sum("c.by").alias("by"), F.max("c.seen").alias("seen")))
    # One row per calendar day is left here, so a single task can add them up.
    inside = F.sum("by").over(Window.orderBy("day"))
    return per_day.select("day", inside.alias("active_users_7d"), "seen").where("seen").drop("seen")


def estimate_daily_active_users(events: DataFrame) -> DataFrame:
    """``(day, active_users_est)`` from a mergeable HLL sketch per day."""
    return events.groupBy("day").agg(
        approx_distinct(F.when(is_active(), F.col("user_name"))).alias("active_users_est"))


def build_player_profiles(events: DataFrame) -> DataFrame:
    """One row per user: first event, first registration, registrations, active days."""
    return events.groupBy("user_name").agg(
        F.min("event_time").alias("first_event"),
        F.min(F.when(_is(REGISTER), F.col("event_time"))).alias("first_register"),
        F.count(F.when(_is(REGISTER), 1)).alias("registers"),
        F.count_distinct(F.when(is_active(), F.col("day"))).alias("active_days"))


# Jobs over a folder of tables.

def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_events(read_table(spark, tables_dir, "game_log"))


def parse_game_log_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed game-log events, stored beside the short lines."""
    parsed = parse_game_log(read_table(spark, tables_dir, "game_log"))
    return store_parsed(parsed, scratch_path(spark, "game-events")).accepted()


def daily_new_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register lines per day."""
    return count_daily_new_users(_events(spark, tables_dir))


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct registering or logging-in users per day."""
    return count_daily_active_users(_events(spark, tables_dir))


def next_day_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register lines per day whose user logs in the next day, and the rate."""
    return daily_kpis(_events(spark, tables_dir)).select(
        "day", "new_users", "retained", "retention_rate")


def daily_game_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New, active, retained and retention rate per day, from one scan."""
    return daily_kpis(_events(spark, tables_dir))


def day_n_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retention curve for lags 1 to 7 days."""
    return retention_curve(_events(spark, tables_dir))


def events_per_code_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and distinct users per code and day."""
    return count_events_per_code_per_day(_events(spark, tables_dir))


def rolling_7day_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct active users over the seven days ending on each day."""
    return count_rolling_active_users(_events(spark, tables_dir))


def approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimate of daily active users."""
    return estimate_daily_active_users(_events(spark, tables_dir))


def player_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile row per player."""
    return build_player_profiles(_events(spark, tables_dir))


# Reference SQL (DuckDB dialect).

def localized_time_sql(text: str) -> str:
    """DuckDB expression: the game-log time as a timestamp, NULL when invalid."""
    bare = f"regexp_replace({text}, '^([^,]*),[^,]*,', '\\1 ')"
    return (f"(CASE WHEN regexp_full_match({bare}, "
            f"'[0-9]{{4}}年[0-9]{{1,2}}月[0-9]{{1,2}}日 [0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}') "
            f"THEN try_strptime({bare}, '%Y年%m月%d日 %H:%M:%S') END)")


VALID_EVENTS_SQL = f"""
    l AS (SELECT string_split(line, chr(124)) AS f FROM game_log),
    v AS (SELECT f[1] AS code, f[4] AS u, {localized_time_sql('f[2]')} AS t
          FROM l WHERE len(f) >= 4),
    e AS (SELECT code, u, t, CAST(t AS DATE) AS day FROM v WHERE t IS NOT NULL)"""

DAILY_NEW_USERS_SQL = f"""
WITH {VALID_EVENTS_SQL}
SELECT day, count(*) FILTER (WHERE code = '1')::BIGINT AS new_users FROM e GROUP BY day
"""

DAILY_ACTIVE_USERS_SQL = f"""
WITH {VALID_EVENTS_SQL}
SELECT day, count(DISTINCT u) FILTER (WHERE code IN ('1', '2'))::BIGINT AS active_users
FROM e GROUP BY day
"""

DAILY_GAME_KPIS_SQL = f"""
WITH {VALID_EVENTS_SQL},
logins AS (SELECT DISTINCT u, day FROM e WHERE code = '2'),
per_day AS (
  SELECT day,
         count(*) FILTER (WHERE code = '1')::BIGINT AS new_users,
         count(DISTINCT u) FILTER (WHERE code IN ('1', '2'))::BIGINT AS active_users
  FROM e GROUP BY day),
ret AS (SELECT e.day, count(*) AS retained FROM e JOIN logins g
        ON g.u = e.u AND g.day = e.day + 1 WHERE e.code = '1' GROUP BY e.day)
SELECT p.day, p.new_users, p.active_users, coalesce(r.retained, 0)::BIGINT AS retained,
       CASE WHEN p.new_users > 0 THEN coalesce(r.retained, 0) / p.new_users END
           AS retention_rate
FROM per_day p LEFT JOIN ret r ON r.day = p.day
"""

NEXT_DAY_RETENTION_SQL = f"""
SELECT day, new_users, retained, retention_rate FROM ({DAILY_GAME_KPIS_SQL})
"""

DAY_N_RETENTION_SQL = f"""
WITH {VALID_EVENTS_SQL},
logins AS (SELECT DISTINCT u, day FROM e WHERE code = '2'),
regs AS (SELECT day, u FROM e WHERE code = '1'),
days AS (SELECT day, count(*) AS new_users FROM regs GROUP BY day),
lags AS (SELECT CAST(unnest(range(1, 8)) AS INTEGER) AS lag),
ret AS (SELECT r.day, l.lag, count(*) AS retained FROM regs r CROSS JOIN lags l
        JOIN logins g ON g.u = r.u AND g.day = r.day + l.lag GROUP BY 1, 2)
SELECT d.day, l.lag::INTEGER AS lag, d.new_users::BIGINT AS new_users,
       coalesce(ret.retained, 0)::BIGINT AS retained,
       coalesce(ret.retained, 0) / d.new_users AS retention_rate
FROM days d CROSS JOIN lags l LEFT JOIN ret ON ret.day = d.day AND ret.lag = l.lag
"""

EVENTS_PER_CODE_PER_DAY_SQL = f"""
WITH {VALID_EVENTS_SQL}
SELECT day, code AS event_code, count(*)::BIGINT AS events, count(DISTINCT u)::BIGINT AS users
FROM e GROUP BY 1, 2
"""

ROLLING_7DAY_ACTIVE_USERS_SQL = f"""
WITH {VALID_EVENTS_SQL},
days AS (SELECT DISTINCT day FROM e),
act AS (SELECT DISTINCT u, day FROM e WHERE code IN ('1', '2'))
SELECT d.day, count(DISTINCT a.u)::BIGINT AS active_users_7d
FROM days d LEFT JOIN act a ON a.day BETWEEN d.day - 6 AND d.day
GROUP BY d.day
"""

PLAYER_FIRST_SEEN_SQL = f"""
WITH {VALID_EVENTS_SQL}
SELECT u AS user_name, min(t) AS first_event, min(t) FILTER (WHERE code = '1') AS first_register,
       count(*) FILTER (WHERE code = '1')::BIGINT AS registers,
       count(DISTINCT day) FILTER (WHERE code IN ('1', '2'))::BIGINT AS active_days
FROM e GROUP BY u
"""

PARSE_GAME_LOG_SQL = f"""
WITH l AS (SELECT string_split(line, chr(124)) AS f FROM game_log)
SELECT f[1] AS event_code, {localized_time_sql('f[2]')} AS event_time, f[3] AS ip,
       f[4] AS user_name, f[5] AS role, f[6] AS gender,
       CASE WHEN regexp_full_match(f[7], '[+-]?[0-9]+') THEN TRY_CAST(f[7] AS INTEGER) END
           AS level,
       CASE WHEN regexp_full_match(split_part(f[9], '/', 1), '[0-9]+')
            THEN TRY_CAST(split_part(f[9], '/', 1) AS BIGINT) END AS money
FROM l WHERE len(f) >= 4
"""

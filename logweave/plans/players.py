"""How players come, stay and leave: presence, growth and the way to a first purchase.

All reports read the valid events of the game log (see ``kpi``).  Repeated lines
never change a result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import field, field_count, ipv4_number, localized_time, split_fields
from ..operators.range_join import range_lookup
from ..operators.series import neighbour_pairs, occupancy
from ..sources.tables import read_table
from .geo import RULE_KEYS, ipv4_number_sql
from .kpi import LEVEL_UP, LOGIN, REGISTER, VALID_EVENTS_SQL, is_active, localized_time_sql, valid_events

LOGOUT = "3"
PURCHASE = "12"
DAY_SECONDS = 86400


def game_sessions(events: DataFrame) -> DataFrame:
    """``(user_name, start, end)`` in epoch seconds: a login or registration directly followed by a logout.

    Within a second logouts come first.  Starts and logouts without a partner give no session.
    """
    moves = events.where(is_active() | (F.col("event_code") == LOGOUT)).select(
        "user_name", F.unix_seconds("event_time").alias("at"), is_active().alias("starts"))
    pairs = neighbour_pairs(moves, ["user_name"], ["at", "starts"], F.floor(F.col("at") / 3600))
    return pairs.where(F.col("earlier.starts") & ~F.col("later.starts")).select(
        "user_name", F.col("earlier.at").alias("start"), F.col("later.at").alias("end"))


def count_online_players(events: DataFrame) -> DataFrame:
    """``(day, players, online_seconds, peak_online, peak_at)`` per UTC day touched by a session."""
    return occupancy(game_sessions(events), "user_name", DAY_SECONDS).select(
        F.date_from_unix_date((F.col("unit") / DAY_SECONDS).cast("int")).alias("day"),
        F.col("visitors").alias("players"), F.col("seconds").alias("online_seconds"),
        F.col("peak").alias("peak_online"), F.timestamp_seconds("peak_at").alias("peak_at"))


def split_active_users(events: DataFrame) -> DataFrame:
    """``(day, active_users, first_time, retained, returned, lost)`` for every calendar day.

    Each user's active days know the one before and the one after.  A user is
    lost on the day after an active day without another.
    """
    per_user = events.groupBy("user_name", "day").agg(F.max(is_active()).alias("active"))
    by_day = Window.partitionBy("user_name").orderBy("day")
    days = per_user.where("active").select("day", F.lag("day").over(by_day).alias("before"),
                                           F.lead("day").over(by_day).alias("after"))
    since = F.date_diff("day", "before")
    kind = (F.when(since.isNull(), "first_time").when(since == 1, "retained").otherwise("returned"))
    stays = F.coalesce(F.date_diff("after", "day") == 1, F.lit(False))
    here = F.struct(F.col("day").alias("day"), kind.alias("kind"))
    gone = F.struct(F.date_add("day", 1).alias("day"), F.lit("lost").alias("kind"))
    counts = (days.select(F.explode(F.when(stays, F.array(here)).otherwise(F.array(here, gone))).alias("c"))
              .groupBy(F.col("c.day").alias("day"))
              .agg(*[F.count(F.when(F.col("c.kind") == name, 1)).alias(name)
                     for name in ("first_time", "retained", "returned", "lost")]))
    calendar = per_user.agg(F.min("day").alias("a"), F.max("day").alias("b")).where("a is not null") \
        .select(F.explode(F.sequence("a", "b")).alias("day"))
    filled = calendar.join(counts, "day", "left").na.fill(0)
    return filled.select("day", (F.col("first_time") + F.col("retained") + F.col("returned")).alias("active_users"),
                         "first_time", "retained", "returned", "lost")


def count_funnel_steps(events: DataFrame) -> DataFrame:
    """``(day, registered, levelled_up, bought)`` by the day of each player's first registration.

    A step counts from the time of the one before it: the first level-up since
    the registration, then any purchase since that level-up.
    """
    steps = (events.where(F.col("event_code").isin(REGISTER, LEVEL_UP, PURCHASE))
             .select("user_name", "event_code", "event_time").distinct())

    def times(code: str):
        return F.when(F.col("event_code") == code, F.col("event_time"))

    registered = F.min(times(REGISTER)).over(Window.partitionBy("user_name"))
    players = (steps.withColumn("registered_at", registered).where(F.col("registered_at").isNotNull())
               .groupBy("user_name", "registered_at")
               .agg(F.min(F.when(F.col("event_time") >= F.col("registered_at"), times(LEVEL_UP))).alias("level"),
                    F.max(times(PURCHASE)).alias("purchase")))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("registered_at") / DAY_SECONDS).cast("int"))
    return players.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("registered"), F.count("level").alias("levelled_up"),
        F.count(F.when(F.col("purchase") >= F.col("level"), 1)).alias("bought"))


def find_distant_logins(lines: DataFrame, rules: DataFrame, within_seconds: int = 3600,
                        line_col: str = "line") -> DataFrame:
    """``(user_name, from_at, from_province, to_at, to_province)``: neighbouring logins too far apart.

    Logins whose address has no province are left out first.  Overlapping address ranges stop the job.
    """
    f = lines.select(split_fields(line_col, "|").alias("f")).where(field_count("f") >= 4)
    logins = (f.where(field("f", 0).isin(REGISTER, LOGIN))
              .select(field("f", 3).alias("user_name"), localized_time(field("f", 1)).alias("at"),
                      ipv4_number(field("f", 2)).alias("ip_num"))
              .where(F.col("at").isNotNull() & F.col("ip_num").isNotNull()))
    located = range_lookup(logins, "ip_num", rules, "start_num", "end_num", ["province"], rule_keys=RULE_KEYS)
    known = located.where(F.col("province").isNotNull())
    pairs = neighbour_pairs(known, ["user_name"], ["at", "province"], F.floor(F.unix_seconds("at") / 3600))
    apart = F.unix_seconds("later.at") - F.unix_seconds("earlier.at")
    return pairs.where((F.col("earlier.province") != F.col("later.province")) & (apart <= within_seconds)).select(
        "user_name", F.col("earlier.at").alias("from_at"), F.col("earlier.province").alias("from_province"),
        F.col("later.at").alias("to_at"), F.col("later.province").alias("to_province"))


# Jobs over a folder of tables.

def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_events(read_table(spark, tables_dir, "game_log"))


def daily_online_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players online per day, their time and the day's peak."""
    return count_online_players(_events(spark, tables_dir))


def daily_user_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-time, retained, returned and lost players for every calendar day."""
    return split_active_users(_events(spark, tables_dir))


def registration_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New players per day who levelled up and bought something later."""
    return count_funnel_steps(_events(spark, tables_dir))


def distant_login_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logins of one account from two provinces within an hour."""
    return find_distant_logins(read_table(spark, tables_dir, "game_log"), read_table(spark, tables_dir, "ip_rules"))


# Reference SQL (DuckDB dialect).

DAILY_ONLINE_PLAYERS_SQL = f"""
WITH {VALID_EVENTS_SQL},
m AS (SELECT DISTINCT u, epoch(t)::BIGINT AS sec, code <> '3' AS starts FROM e WHERE code IN ('1', '2', '3')),
p AS (SELECT u, sec AS s, starts, lead(sec) OVER w AS x, lead(starts) OVER w AS again
      FROM m WINDOW w AS (PARTITION BY u ORDER BY sec, starts)),
d AS (SELECT u, unnest(range(s // 86400, (x - 1) // 86400 + 1)) AS day, s, x FROM p WHERE starts AND NOT again),
part AS (SELECT u, day, greatest(s, day * 86400) AS s, least(x, (day + 1) * 86400) AS x FROM d),
load AS (SELECT a.day, a.s AS sec, count(*) AS n FROM (SELECT DISTINCT day, s FROM part) a
         JOIN part b ON a.day = b.day AND b.s <= a.s AND a.s < b.x GROUP BY 1, 2),
top AS (SELECT day, max(n) AS n, arg_min(sec, (-n, sec)) AS sec FROM load GROUP BY day)
SELECT DATE '1970-01-01' + part.day::INTEGER AS day, count(DISTINCT u)::BIGINT AS players,
       sum(part.x - part.s)::BIGINT AS online_seconds, any_value(top.n)::BIGINT AS peak_online,
       make_timestamp(any_value(top.sec) * 1000000) AS peak_at
FROM part JOIN top ON top.day = part.day GROUP BY part.day
"""

DAILY_USER_GROWTH_SQL = f"""
WITH {VALID_EVENTS_SQL},
a AS (SELECT DISTINCT u, day FROM e WHERE code IN ('1', '2')),
c AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM e),
f AS (SELECT u, min(day) AS day FROM a GROUP BY u)
SELECT c.day, (SELECT count(*) FROM a WHERE a.day = c.day) AS active_users,
       (SELECT count(*) FROM f WHERE f.day = c.day) AS first_time,
       (SELECT count(*) FROM a JOIN a b ON a.u = b.u AND b.day = a.day - 1 WHERE a.day = c.day) AS retained,
       (SELECT count(*) FROM a JOIN f ON a.u = f.u AND f.day < a.day
        WHERE a.day = c.day AND NOT EXISTS (SELECT 1 FROM a b WHERE b.u = a.u AND b.day = a.day - 1)) AS returned,
       (SELECT count(*) FROM a WHERE a.day = c.day - 1
        AND NOT EXISTS (SELECT 1 FROM a b WHERE b.u = a.u AND b.day = a.day + 1)) AS lost
FROM c WHERE c.day IS NOT NULL
"""

REGISTRATION_FUNNEL_SQL = f"""
WITH {VALID_EVENTS_SQL},
r AS (SELECT u, min(t) AS t FROM e WHERE code = '1' GROUP BY u),
up AS (SELECT r.u, min(e.t) AS t FROM r JOIN e ON e.u = r.u AND e.code = '4' AND e.t >= r.t GROUP BY r.u),
b AS (SELECT DISTINCT up.u FROM up JOIN e ON e.u = up.u AND e.code = '12' AND e.t >= up.t)
SELECT CAST(r.t AS DATE) AS day, count(*)::BIGINT AS registered, count(up.u)::BIGINT AS levelled_up,
       count(b.u)::BIGINT AS bought
FROM r LEFT JOIN up ON up.u = r.u LEFT JOIN b ON b.u = r.u GROUP BY 1
"""

DISTANT_LOGIN_ALERTS_SQL = f"""
WITH l AS (SELECT string_split(line, chr(124)) AS f FROM game_log),
g AS (SELECT f[4] AS u, {localized_time_sql('f[2]')} AS t, {ipv4_number_sql('f[3]')} AS ip
      FROM l WHERE len(f) >= 4 AND f[1] IN ('1', '2')),
k AS (SELECT DISTINCT u, t, province FROM g JOIN ip_rules r ON g.ip BETWEEN r.start_num AND r.end_num
      WHERE t IS NOT NULL AND province IS NOT NULL),
p AS (SELECT u, t, province, lead(t) OVER w AS t2, lead(province) OVER w AS p2
      FROM k WINDOW w AS (PARTITION BY u ORDER BY t, province))
SELECT u AS user_name, t AS from_at, province AS from_province, t2 AS to_at, p2 AS to_province
FROM p WHERE p2 <> province AND epoch(t2) - epoch(t) <= 3600
"""

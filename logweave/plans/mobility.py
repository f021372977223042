"""Phone attachments to base stations: dwell time per phone and station.

The station log has ``phone, logged (yyyyMMddHHmmss), station, flag`` with
flag ``1`` for a connect; every other flag value (``0``, junk or NULL) counts
as a disconnect.  Rows with a time that is not exactly 14 digits forming a
real date-time are dropped.  A phone's dwell at a station is the sum of its
disconnect times minus the sum of its connect times: connects and
disconnects never have to be paired row by row, so the whole computation is
one aggregation per (phone, station).

Two dwell units exist: ``seconds`` (epoch seconds, NULL when connect and
disconnect counts differ) and ``packed``, the raw difference of the 14-digit
numbers, kept for compatibility with older reports (not a duration: 07:50 to
08:10 scores 6000 while 08:10 to 08:50 scores 4000).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import decimal_or_null, int_or_null, java_trim, packed_time
from ..operators.ranking import top_n_per_group
from ..operators.series import neighbour_pairs, occupancy
from ..session import scratch_path
from ..sinks.parsed import Parsed, store_parsed
from ..sources.tables import read_table

CONNECT = "1"


def parse_station_log(log: DataFrame) -> Parsed:
    """Typed rows ``(phone, station, logged_at, is_connect)``.

    Rows without a real 14-digit time or a flag of exactly ``0`` or ``1`` are rejected.
    """
    return Parsed(log.withColumn("_t", packed_time("logged")), F.col("_t").isNotNull() & F.col("flag").isin("0", "1"), {
        "phone": F.col("phone"),
        "station": F.col("station"),
        "logged_at": F.col("_t"),
        "is_connect": F.col("flag") == CONNECT}, log.columns)


def load_station_table(stations: DataFrame) -> DataFrame:
    """``(station, lon, lat, kind)`` typed from text; CR and blanks trimmed off kind."""
    return stations.select(
        "station",
        decimal_or_null("lon").alias("lon"),
        decimal_or_null("lat").alias("lat"),
        int_or_null(java_trim("kind"), "int").alias("kind"))


def timed_rows(log: DataFrame) -> DataFrame:
    """Log rows with a valid time: ``phone, station, logged, seconds, connect``."""
    t = packed_time("logged")
    return (log.select("phone", "station", "logged", F.unix_seconds(t).alias("seconds"),
                       F.coalesce(F.col("flag") == CONNECT, F.lit(False)).alias("connect"))
            .where(F.col("seconds").isNotNull()))


def pair_dwell(log: DataFrame) -> DataFrame:
    """``(phone, station, connects, disconnects, dwell_seconds, dwell_packed)``."""
    rows = timed_rows(log)
    sign = F.when(F.col("connect"), F.lit(-1)).otherwise(F.lit(1))
    agg = rows.groupBy("phone", "station").agg(
        F.count(F.when(F.col("connect"), 1)).alias("connects"),
        F.count(F.when(~F.col("connect"), 1)).alias("disconnects"),
        F.sum(sign * F.col("seconds")).alias("_secs"),
        F.sum(sign * F.col("logged").cast("decimal(38,0)")).alias("dwell_packed"))
    return agg.select(
        "phone", "station", "connects", "disconnects",
        F.when(F.col("connects") == F.col("disconnects"), F.col("_secs"))
         .cast("long").alias("dwell_seconds"),
        F.col("dwell_packed").cast("decimal(38,0)").alias("dwell_packed"))


def with_station_coordinates(pairs: DataFrame, stations: DataFrame) -> DataFrame:
    """Inner join to the station table on exact station text.

    Unknown stations vanish; a station listed twice yields its pair twice.
    The station table is a dimension: Spark broadcasts it when its measured
    size is under the broadcast threshold and shuffles otherwise.
    """
    coords = stations.select(
        "station", decimal_or_null("lon").alias("lon"), decimal_or_null("lat").alias("lat"))
    return pairs.join(coords, "station", "inner")


def rank_dwell(pairs: DataFrame, stations: DataFrame, unit: str = "seconds",
               n: int = 2) -> DataFrame:
    """Top ``n`` known stations per phone by dwell (``seconds`` or ``packed``)."""
    dwell = "dwell_seconds" if unit == "seconds" else "dwell_packed"
    joined = with_station_coordinates(pairs.select("phone", "station", dwell), stations)
    order = [F.col(dwell).desc_nulls_last(), F.col("station").asc_nulls_last(),
             F.col("lon").asc_nulls_last(), F.col("lat").asc_nulls_last()]
    ranked = top_n_per_group(joined, ["phone"], order, n)
    return ranked.select("phone", "station", dwell, "lon", "lat",
                         F.col("rank").cast("int").alias("rank"))


def gather_phone_station_lists(pairs: DataFrame, stations: DataFrame) -> DataFrame:
    """``(phone, stations)``: each phone's known stations, longest stay first.

    The input has one row per (phone, station) already, so a list holds one
    entry per distinct station of its phone, however many rows the phone logged.
    """
    joined = with_station_coordinates(pairs.select("phone", "station", "dwell_seconds"),
                                      stations)
    item = F.struct(F.col("dwell_seconds").isNull().alias("k0"),
                    (-F.col("dwell_seconds")).alias("k1"),
                    F.col("station").alias("station"),
                    F.col("dwell_seconds").alias("dwell_seconds"))
    lists = joined.groupBy("phone").agg(F.sort_array(F.collect_list(item)).alias("items"))
    return lists.select("phone", F.transform(
        "items", lambda x: F.struct(x["station"].alias("station"),
                                    x["dwell_seconds"].alias("dwell_seconds"))
    ).alias("stations"))


def summarize_station_usage(log: DataFrame, stations: DataFrame) -> DataFrame:
    """``(station, phones, connects, dwell_seconds)`` for known stations in the log."""
    pairs = pair_dwell(log)
    known = pairs.join(stations.select("station").distinct(), "station", "left_semi")
    return known.groupBy("station").agg(
        F.count(F.lit(1)).alias("phones"),
        F.sum("connects").cast("long").alias("connects"),
        F.sum("dwell_seconds").cast("long").alias("dwell_seconds"))


def find_unknown_stations(log: DataFrame, stations: DataFrame) -> DataFrame:
    """``(station, rows, phones)`` for log stations missing from the table (NULL too)."""
    unknown = log.join(stations.select("station").distinct(), "station", "left_anti")
    return unknown.groupBy("station").agg(F.count(F.lit(1)).alias("rows"),
                                          F.count_distinct("phone").alias("phones"))


def count_station_moves(log: DataFrame) -> DataFrame:
    """``(from_station, to_station, moves, phones)``: how phones go from one station to the next.

    A phone's connects are taken in time order; two neighbours at different
    stations are a move, however long it takes.  Repeated rows count once.
    """
    connects = timed_rows(log).where(F.col("connect") & F.col("station").isNotNull())
    pairs = neighbour_pairs(connects, ["phone"], ["seconds", "station"], F.floor(F.col("seconds") / 3600))
    moves = pairs.select("phone", F.col("earlier.station").alias("from_station"),
                         F.col("later.station").alias("to_station")).where("from_station <> to_station")
    return moves.groupBy("from_station", "to_station").agg(
        F.count(F.lit(1)).alias("moves"), F.count_distinct("phone").alias("phones"))


def measure_station_load(log: DataFrame) -> DataFrame:
    """``(station, hour, phones, attached_seconds, peak_phones)`` per UTC hour touched by a stay.

    A stay is a connect directly followed by a disconnect of the same phone and
    station.  Within a second disconnects come first.  Rows without a partner give no stay.
    """
    keys = ["phone", "station"]
    rows = timed_rows(log).where(F.col("station").isNotNull())
    pairs = neighbour_pairs(rows, keys, ["seconds", "connect"], F.floor(F.col("seconds") / 86400))
    stays = pairs.where(F.col("earlier.connect") & ~F.col("later.connect")).select(
        *keys, F.col("earlier.seconds").alias("start"), F.col("later.seconds").alias("end"))
    return occupancy(stays, "phone", 3600, ("station",)).select(
        "station", F.timestamp_seconds("unit").alias("hour"), F.col("visitors").alias("phones"),
        F.col("seconds").alias("attached_seconds"), F.col("peak").alias("peak_phones"))


# Jobs over a folder of tables.

def top_dwell_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two known stations where each phone stayed longest, in seconds."""
    log = read_table(spark, tables_dir, "station_log")
    return rank_dwell(pair_dwell(log), read_table(spark, tables_dir, "stations"), "seconds")


def top_dwell_stations_packed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same ranking by the packed-digit dwell figure."""
    log = read_table(spark, tables_dir, "station_log")
    return rank_dwell(pair_dwell(log), read_table(spark, tables_dir, "stations"), "packed")


def parse_station_log_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed station-log rows with a valid time and flag."""
    parsed = parse_station_log(read_table(spark, tables_dir, "station_log"))
    return store_parsed(parsed, scratch_path(spark, "attachments")).accepted()


def station_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves between base stations as an origin-destination table."""
    return count_station_moves(read_table(spark, tables_dir, "station_log"))


def station_hourly_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attached phones per base station and hour."""
    return measure_station_load(read_table(spark, tables_dir, "station_log"))


def load_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed base-station table."""
    return load_station_table(read_table(spark, tables_dir, "stations"))


def dwell_per_phone_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connects, disconnects and dwell for every phone and station pair."""
    return pair_dwell(read_table(spark, tables_dir, "station_log")).drop("dwell_packed")


def unbalanced_station_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs whose connect and disconnect counts differ."""
    pairs = pair_dwell(read_table(spark, tables_dir, "station_log"))
    return pairs.where(F.col("connects") != F.col("disconnects")) \
        .select("phone", "station", "connects", "disconnects")


def phone_station_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each phone's known stations and dwell as one ordered list."""
    log = read_table(spark, tables_dir, "station_log")
    return gather_phone_station_lists(pair_dwell(log), read_table(spark, tables_dir, "stations"))


def station_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phones, connects and total dwell per known station."""
    return summarize_station_usage(read_table(spark, tables_dir, "station_log"),
                                   read_table(spark, tables_dir, "stations"))


def unknown_station_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log stations that the station table lacks."""
    return find_unknown_stations(read_table(spark, tables_dir, "station_log"),
                                 read_table(spark, tables_dir, "stations"))


# Reference SQL (DuckDB dialect).

_TIMED_SQL = """
    t AS (SELECT phone, station, logged, coalesce(flag = '1', false) AS c,
                 CASE WHEN regexp_full_match(logged, '[0-9]{14}')
                      THEN try_strptime(logged, '%Y%m%d%H%M%S') END AS ts
          FROM station_log),
    v AS (SELECT *, epoch(ts)::BIGINT AS secs FROM t WHERE ts IS NOT NULL),
    pairs AS (SELECT phone, station,
                     count(*) FILTER (WHERE c)::BIGINT AS connects,
                     count(*) FILTER (WHERE NOT c)::BIGINT AS disconnects,
                     sum(CASE WHEN c THEN -secs ELSE secs END) AS s,
                     sum(CASE WHEN c THEN -CAST(logged AS HUGEINT) ELSE CAST(logged AS HUGEINT) END)
                         AS packed
              FROM v GROUP BY phone, station),
    dw AS (SELECT phone, station, connects, disconnects,
                  CASE WHEN connects = disconnects THEN s END::BIGINT AS dwell_seconds,
                  CAST(packed AS DECIMAL(38,0)) AS dwell_packed FROM pairs),
    st AS (SELECT station,
                  CASE WHEN regexp_full_match(lon, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                       THEN TRY_CAST(lon AS DECIMAL(9,6)) END AS lon,
                  CASE WHEN regexp_full_match(lat, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                       THEN TRY_CAST(lat AS DECIMAL(9,6)) END AS lat
           FROM stations)"""

TOP_DWELL_STATIONS_SQL = f"""
WITH {_TIMED_SQL},
j AS (SELECT dw.phone, dw.station, dw.dwell_seconds, st.lon, st.lat,
             row_number() OVER (PARTITION BY dw.phone ORDER BY dw.dwell_seconds DESC NULLS LAST,
                                dw.station NULLS LAST, st.lon NULLS LAST, st.lat NULLS LAST) AS rank
      FROM dw JOIN st ON st.station = dw.station)
SELECT phone, station, dwell_seconds, lon, lat, rank::INTEGER AS rank FROM j WHERE rank <= 2
"""

TOP_DWELL_STATIONS_PACKED_SQL = f"""
WITH {_TIMED_SQL},
j AS (SELECT dw.phone, dw.station, dw.dwell_packed, st.lon, st.lat,
             row_number() OVER (PARTITION BY dw.phone ORDER BY dw.dwell_packed DESC,
                                dw.station NULLS LAST, st.lon NULLS LAST, st.lat NULLS LAST) AS rank
      FROM dw JOIN st ON st.station = dw.station)
SELECT phone, station, dwell_packed, lon, lat, rank::INTEGER AS rank FROM j WHERE rank <= 2
"""

DWELL_PER_PHONE_STATION_SQL = f"""
WITH {_TIMED_SQL}
SELECT phone, station, connects, disconnects, dwell_seconds FROM dw
"""

UNBALANCED_STATION_PAIRS_SQL = f"""
WITH {_TIMED_SQL}
SELECT phone, station, connects, disconnects FROM dw WHERE connects <> disconnects
"""

STATION_USAGE_SQL = f"""
WITH {_TIMED_SQL}
SELECT station, count(*)::BIGINT AS phones, sum(connects)::BIGINT AS connects,
       sum(dwell_seconds)::BIGINT AS dwell_seconds
FROM dw WHERE station IN (SELECT station FROM stations) GROUP BY station
"""

UNKNOWN_STATION_ROWS_SQL = """
SELECT station, count(*)::BIGINT AS rows, count(DISTINCT phone)::BIGINT AS phones
FROM station_log l
WHERE NOT EXISTS (SELECT 1 FROM stations s WHERE s.station = l.station)
GROUP BY station
"""

PARSE_STATION_LOG_SQL = """
SELECT phone, station, try_strptime(logged, '%Y%m%d%H%M%S') AS logged_at, flag = '1' AS is_connect
FROM station_log
WHERE regexp_full_match(logged, '[0-9]{14}') AND try_strptime(logged, '%Y%m%d%H%M%S') IS NOT NULL
  AND flag IN ('0', '1')
"""

_CONNECTS_SQL = """
    t AS (SELECT phone, station, coalesce(flag = '1', false) AS connect,
                 epoch(try_strptime(logged, '%Y%m%d%H%M%S'))::BIGINT AS sec
          FROM station_log WHERE regexp_full_match(logged, '[0-9]{14}') AND station IS NOT NULL)"""

STATION_FLOWS_SQL = f"""
WITH {_CONNECTS_SQL},
c AS (SELECT DISTINCT phone, station, sec FROM t WHERE connect AND sec IS NOT NULL),
p AS (SELECT phone, station, lead(station) OVER (PARTITION BY phone ORDER BY sec, station) AS following FROM c)
SELECT station AS from_station, following AS to_station, count(*)::BIGINT AS moves, count(DISTINCT phone)::BIGINT AS phones
FROM p WHERE following <> station GROUP BY 1, 2
"""

STATION_HOURLY_LOAD_SQL = f"""
WITH {_CONNECTS_SQL},
m AS (SELECT DISTINCT phone, station, sec, connect FROM t WHERE sec IS NOT NULL),
p AS (SELECT phone, station, sec AS s, connect, lead(sec) OVER w AS x, lead(connect) OVER w AS again
      FROM m WINDOW w AS (PARTITION BY phone, station ORDER BY sec, connect)),
d AS (SELECT phone, station, unnest(range(s // 3600, (x - 1) // 3600 + 1)) AS hour, s, x
      FROM p WHERE connect AND NOT again),
part AS (SELECT phone, station, hour, greatest(s, hour * 3600) AS s, least(x, (hour + 1) * 3600) AS x FROM d),
load AS (SELECT a.station, a.hour, a.s, count(*) AS n FROM (SELECT DISTINCT station, hour, s FROM part) a
         JOIN part b ON a.station = b.station AND a.hour = b.hour AND b.s <= a.s AND a.s < b.x GROUP BY 1, 2, 3),
top AS (SELECT station, hour, max(n) AS n FROM load GROUP BY 1, 2)
SELECT part.station, make_timestamp(part.hour * 3600000000) AS hour, count(DISTINCT phone)::BIGINT AS phones,
       sum(part.x - part.s)::BIGINT AS attached_seconds, any_value(top.n)::BIGINT AS peak_phones
FROM part JOIN top ON top.station = part.station AND top.hour = part.hour GROUP BY part.station, part.hour
"""

LOAD_STATIONS_SQL = """
SELECT station,
       CASE WHEN regexp_full_match(lon, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
            THEN TRY_CAST(lon AS DECIMAL(9,6)) END AS lon,
       CASE WHEN regexp_full_match(lat, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
            THEN TRY_CAST(lat AS DECIMAL(9,6)) END AS lat,
       CASE WHEN regexp_full_match(regexp_replace(kind, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'),
                                   '[+-]?[0-9]+')
            THEN TRY_CAST(regexp_replace(kind, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')
                          AS INTEGER) END AS kind
FROM stations
"""

PHONE_STATION_LISTS_SQL = f"""
WITH {_TIMED_SQL},
j AS (SELECT dw.phone, dw.station, dw.dwell_seconds FROM dw JOIN st ON st.station = dw.station)
SELECT phone,
       list({{'station': station, 'dwell_seconds': dwell_seconds}}
            ORDER BY dwell_seconds DESC NULLS LAST, station) AS stations
FROM j GROUP BY phone
"""

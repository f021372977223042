"""Web access log and IPv4 region lookups.

Access lines are ``stamp|ip|host|path|status|bytes|agent|referer|``.  Client
addresses are turned into numbers and looked up in a table of disjoint
address ranges (``ip_rules``) with the bucketed range join.

Counting reports aggregate per address number *before* the lookup: a single
busy client (a crawler can send a large share of all lines) collapses to one
row in map-side partial aggregation, so neither the join nor the shuffle sees
the hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import (field, field_count, int_or_null, ipv4_number, ipv4_text,
                         packed_time_micros, packed_time_prefix, split_fields,
                         utc_day, utc_hour)
from ..functions.ipv4 import MAX_IPV4
from ..operators.range_join import overlapping_ranges, range_lookup
from ..operators.ranking import top_k
from ..operators.sketches import approx_distinct
from ..session import scratch_path
from ..sinks.jdbc import dated_counts
from ..sinks.parsed import Parsed, store_parsed
from ..sources.tables import read_table

RULE_KEYS = ["start_ip", "start_num", "end_num"]


def _fields(access: DataFrame, line_col: str = "line") -> DataFrame:
    return access.select(split_fields(line_col, "|").alias("f"))


def _lookup(facts: DataFrame, point: str, rules: DataFrame, payload: list[str],
            how: str = "inner", matched_col: str | None = None) -> DataFrame:
    return range_lookup(facts, point, rules, "start_num", "end_num", payload, how=how,
                        rule_keys=RULE_KEYS, matched_col=matched_col)


def parse_access_log(access: DataFrame, line_col: str = "line") -> Parsed:
    """Typed request rows; lines with fewer than 8 fields are rejected."""
    f = F.col("_f")
    return Parsed(access.withColumn("_f", split_fields(line_col, "|")), field_count(f) >= 8, {
        "requested_at": packed_time_micros(field(f, 0)),
        "ip": field(f, 1),
        "ip_num": ipv4_number(field(f, 1)),
        "host": field(f, 2),
        "path": field(f, 3),
        "status": int_or_null(field(f, 4), "int"),
        "bytes": int_or_null(field(f, 5), "bigint"),
        "agent": field(f, 6),
        "referer": field(f, 7)}, [line_col])


def requests_per_address_text(access: DataFrame, line_col: str = "line") -> DataFrame:
    """``(ip_num, n)``: lines per distinct client address *text* with a valid number.

    Lines are counted per address text first, so the address is parsed once
    per distinct text instead of once per line, and a busy client collapses
    to one row per map task before the shuffle.  Texts that differ only in
    leading zeros share a number and keep separate rows: sums over them are
    right, distinct counts must use ``requests_per_address``.
    """
    texts = (_fields(access, line_col).where(field_count("f") >= 2)
             .groupBy(field("f", 1).alias("ip")).agg(F.count(F.lit(1)).alias("n")))
    # Every group has n >= 1, so the guard never changes a value; it ties the
    # number to the aggregate, which keeps the optimizer from pushing the
    # parse (and the null checks inferred from the join) below the grouping.
    number = F.when(F.col("n") > 0, ipv4_number("ip"))
    return texts.select(number.alias("ip_num"), "n").where(F.col("ip_num").isNotNull())


def requests_per_address(access: DataFrame, line_col: str = "line") -> DataFrame:
    """``(ip_num, n)``: lines per valid client address number, one row per number."""
    return (requests_per_address_text(access, line_col)
            .groupBy("ip_num").agg(F.sum("n").cast("long").alias("n")))


def count_requests_by_province(access: DataFrame, rules: DataFrame,
                               line_col: str = "line") -> DataFrame:
    """``(province, n)``: matched requests per province of the containing range."""
    located = _lookup(requests_per_address_text(access, line_col), "ip_num", rules,
                      ["province"])
    return located.groupBy("province").agg(F.sum("n").cast("long").alias("n"))


def count_requests_by_province_day(access: DataFrame, rules: DataFrame,
                                   line_col: str = "line") -> DataFrame:
    """``(day, province, n)`` for lines with a valid stamp and a matched address."""
    f = _fields(access, line_col)
    # Addresses are parsed once per day and distinct text, not once per line.
    per_day_text = (f.select(utc_day(packed_time_prefix(field("f", 0))).alias("day"), field("f", 1).alias("ip"))
                    .where(F.col("day").isNotNull() & F.col("ip").isNotNull())
                    .groupBy("day", "ip").agg(F.count(F.lit(1)).alias("n")))
    # The n > 0 guard (always true) keeps the parse above the grouping, as in
    # requests_per_address_text.
    per_day_ip = (per_day_text.select("day", F.when(F.col("n") > 0, ipv4_number("ip")).alias("ip_num"), "n")
                  .where(F.col("ip_num").isNotNull()))
    located = _lookup(per_day_ip, "ip_num", rules, ["province"])
    return located.groupBy("day", "province").agg(F.sum("n").cast("long").alias("n"))


def count_distinct_ips_by_province(access: DataFrame, rules: DataFrame,
                                   line_col: str = "line") -> DataFrame:
    """``(province, requests, ips)``, addresses compared by number."""
    located = _lookup(requests_per_address(access, line_col), "ip_num", rules, ["province"])
    return located.groupBy("province").agg(
        F.sum("n").cast("long").alias("requests"),
        F.count(F.lit(1)).cast("long").alias("ips"))


def estimate_distinct_ips_by_province(access: DataFrame, rules: DataFrame,
                                      line_col: str = "line") -> DataFrame:
    """``(province, ips_est)`` from a mergeable HLL sketch per province.

    Repeats do not change a sketch, so it is fed one row per address text.
    """
    located = _lookup(requests_per_address_text(access, line_col), "ip_num", rules,
                      ["province"])
    return located.groupBy("province").agg(approx_distinct("ip_num").alias("ips_est"))


def find_top_client_ips(access: DataFrame, rules: DataFrame, k: int = 10,
                        line_col: str = "line") -> DataFrame:
    """``(rank, ip, n, province)`` of the k busiest addresses.

    The ranking runs on per-address counts; only the k winners are looked up.
    """
    per_ip = requests_per_address(access, line_col)
    best = top_k(per_ip, [F.col("n").desc(), F.col("ip_num").asc()], k)
    located = _lookup(best, "ip_num", rules, ["province"], how="left")
    return located.select("rank", ipv4_text("ip_num").alias("ip"), "n", "province")


def count_status_by_host(access: DataFrame, line_col: str = "line") -> DataFrame:
    """``(host, status, n)`` over lines with at least 5 fields, texts verbatim."""
    f = _fields(access, line_col)
    return (f.where(field_count("f") >= 5)
            .groupBy(field("f", 2).alias("host"), field("f", 4).alias("status"))
            .agg(F.count(F.lit(1)).alias("n")))


def count_hourly_requests(access: DataFrame, line_col: str = "line") -> DataFrame:
    """``(hour, requests, hosts)`` per UTC clock hour of the line stamp."""
    f = _fields(access, line_col)
    rows = (f.where(field_count("f") >= 3)
            .select(utc_hour(packed_time_prefix(field("f", 0))).alias("hour"),
                    field("f", 2).alias("host"))
            .where(F.col("hour").isNotNull()))
    return rows.groupBy("hour").agg(F.count(F.lit(1)).alias("requests"),
                                    F.count_distinct("host").alias("hosts"))


def split_into_visits(access: DataFrame, gap_seconds: int = 1800, line_col: str = "line") -> DataFrame:
    """``(ip_num, started_at, ended_at, requests, hosts)``: each client's requests, split at long gaps.

    A request more than ``gap_seconds`` after the client's previous one starts
    a new visit.  Two requests in one slot of that length are never so far
    apart, so requests are first put together per client, slot and host.  Only
    one row per client and slot is then sorted by time, which keeps a client
    with a large share of all lines spread over the tasks.
    """
    f = _fields(access, line_col)
    requests = f.where(field_count("f") >= 8).select(
        F.unix_micros(packed_time_micros(field("f", 0))).alias("at"), ipv4_number(field("f", 1)).alias("ip_num"),
        field("f", 2).alias("host")).where(F.col("at").isNotNull() & F.col("ip_num").isNotNull())
    gap = gap_seconds * 1000000
    per_host = requests.groupBy("ip_num", F.floor(F.col("at") / gap).alias("slot"), "host").agg(
        F.count(F.lit(1)).alias("n"), F.min("at").alias("first"), F.max("at").alias("last"))
    slots = per_host.groupBy("ip_num", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    by_slot = Window.partitionBy("ip_num").orderBy("slot")
    before = F.lag("last").over(by_slot)
    starts = F.when(before.isNull() | (F.col("first") - before > gap), F.col("first"))
    visits = (slots.withColumn("starts", starts)
              .select("ip_num", "slot", F.last("starts", ignorenulls=True).over(by_slot).alias("started")))
    return per_host.join(visits, ["ip_num", "slot"]).groupBy("ip_num", "started").agg(
        F.max("last").alias("ended"), F.sum("n").alias("requests"), F.count_distinct("host").alias("hosts")).select(
        "ip_num", F.timestamp_micros("started").alias("started_at"), F.timestamp_micros("ended").alias("ended_at"),
        "requests", "hosts")


def summarize_rule_coverage(rules: DataFrame) -> DataFrame:
    """``(province, rules, addresses, lowest)`` with rules taken as given."""
    width = F.when(F.col("start_num") <= F.col("end_num"),
                   F.col("end_num") - F.col("start_num") + 1).otherwise(F.lit(0))
    return rules.groupBy("province").agg(
        F.count(F.lit(1)).alias("rules"),
        F.sum(width).cast("long").alias("addresses"),
        F.min("start_num").alias("lowest"))


def find_rule_problems(rules: DataFrame) -> DataFrame:
    """``(start_ip, start_num, end_num, problem)``, one row per rule and problem."""
    base = rules.select(*RULE_KEYS, "end_ip")
    reversed_ = base.where(F.col("start_num") > F.col("end_num")) \
        .select(*RULE_KEYS, F.lit("reversed").alias("problem"))
    out_of_range = base.where(
        (F.col("start_num") < 0) | (F.col("end_num") < 0)
        | (F.col("start_num") > MAX_IPV4) | (F.col("end_num") > MAX_IPV4)) \
        .select(*RULE_KEYS, F.lit("out_of_range").alias("problem"))
    start_ok = F.coalesce(ipv4_number("start_ip") == F.col("start_num"), F.lit(False))
    end_ok = F.coalesce(ipv4_number("end_ip") == F.col("end_num"), F.lit(False))
    mismatch = base.where(~(start_ok & end_ok)) \
        .select(*RULE_KEYS, F.lit("text_mismatch").alias("problem"))
    overlap = overlapping_ranges(rules, "start_num", "end_num", RULE_KEYS) \
        .select(*RULE_KEYS, F.lit("overlap").alias("problem"))
    return reversed_.unionByName(out_of_range).unionByName(mismatch).unionByName(overlap) \
        .distinct()


def lookup_every_line(access: DataFrame, rules: DataFrame, line_col: str = "line") -> DataFrame:
    """``(ip, ip_num, matched, province, city, isp)`` for every line with a field 1."""
    f = _fields(access, line_col)
    lines = (f.where(field_count("f") >= 2)
             .select(field("f", 1).alias("ip"))
             .withColumn("ip_num", ipv4_number("ip")))
    return _lookup(lines, "ip_num", rules, ["province", "city", "isp"], how="left",
                   matched_col="matched") \
        .select("ip", "ip_num", "matched", "province", "city", "isp")


def classify_lookups(access: DataFrame, rules: DataFrame, line_col: str = "line") -> DataFrame:
    """``(outcome, n)``: short, invalid_ip, no_rule or matched for every line.

    Lines are counted per address text first; each distinct text is then
    parsed once and looked up once in a single left lookup, where texts
    without a number simply find no range.
    """
    f = _fields(access, line_col)
    per_text = f.groupBy((field_count("f") < 2).alias("short"),
                         field("f", 1).alias("ip")).agg(F.count(F.lit(1)).alias("n"))
    # The n > 0 guard (always true) keeps the parse above the grouping, as in
    # requests_per_address_text.
    numbered = per_text.withColumn("ip_num", F.when(F.col("n") > 0, ipv4_number("ip")))
    located = _lookup(numbered, "ip_num", rules, [], how="left", matched_col="_m")
    outcome = (F.when(F.col("short"), F.lit("short"))
               .when(F.col("ip_num").isNull(), F.lit("invalid_ip"))
               .when(F.col("_m"), F.lit("matched"))
               .otherwise(F.lit("no_rule")))
    return located.groupBy(outcome.alias("outcome")).agg(F.sum("n").cast("long").alias("n"))


# Jobs over a folder of tables: (spark, tables_dir) -> DataFrame.

def requests_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched requests per province (the run-date sink lives in the CLI job)."""
    return count_requests_by_province(read_table(spark, tables_dir, "access_lines"),
                                      read_table(spark, tables_dir, "ip_rules"))


def parse_access_log_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed request rows of the access log, stored beside its short lines."""
    parsed = parse_access_log(read_table(spark, tables_dir, "access_lines"))
    return store_parsed(parsed, scratch_path(spark, "requests")).accepted()


def dated_province_counts(spark: SparkSession, tables_dir: str, run_date: str = "2024-03-15") -> DataFrame:
    """The rows that a run on ``run_date`` appends to the SQL table of province counts."""
    return dated_counts(requests_by_province(spark, tables_dir), run_date)


def client_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per client address, separated by thirty minutes without a request."""
    return split_into_visits(read_table(spark, tables_dir, "access_lines"))


def ip_province_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every access line with the region of its address, matched or not."""
    return lookup_every_line(read_table(spark, tables_dir, "access_lines"),
                             read_table(spark, tables_dir, "ip_rules"))


def validate_ip_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every faulty rule of the range table, one row per problem."""
    return find_rule_problems(read_table(spark, tables_dir, "ip_rules"))


def lookup_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts per lookup outcome."""
    return classify_lookups(read_table(spark, tables_dir, "access_lines"),
                            read_table(spark, tables_dir, "ip_rules"))


def requests_by_province_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched requests per province and UTC day."""
    return count_requests_by_province_day(read_table(spark, tables_dir, "access_lines"),
                                          read_table(spark, tables_dir, "ip_rules"))


def distinct_ips_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and distinct addresses per province."""
    return count_distinct_ips_by_province(read_table(spark, tables_dir, "access_lines"),
                                          read_table(spark, tables_dir, "ip_rules"))


def approx_distinct_ips_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimate of distinct addresses per province."""
    return estimate_distinct_ips_by_province(read_table(spark, tables_dir, "access_lines"),
                                             read_table(spark, tables_dir, "ip_rules"))


def top_client_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest client addresses with their province."""
    return find_top_client_ips(read_table(spark, tables_dir, "access_lines"),
                               read_table(spark, tables_dir, "ip_rules"))


def status_mix_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per host and response status."""
    return count_status_by_host(read_table(spark, tables_dir, "access_lines"))


def hourly_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and distinct hosts per UTC hour."""
    return count_hourly_requests(read_table(spark, tables_dir, "access_lines"))


def ip_rules_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranges and covered addresses per province."""
    return summarize_rule_coverage(read_table(spark, tables_dir, "ip_rules"))


# Reference SQL (DuckDB dialect) stating what each report returns; the tests
# run it over the same tables and compare.

def ipv4_number_sql(ip: str) -> str:
    """DuckDB expression: the IPv4 number of dotted text, NULL when invalid."""
    octets = [f"TRY_CAST(string_split({ip}, '.')[{i}] AS BIGINT)" for i in range(1, 5)]
    valid = " AND ".join(f"{o} <= 255" for o in octets)
    return (f"(CASE WHEN regexp_full_match({ip}, '[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}') "
            f"AND {valid} THEN {octets[0]} * 16777216 + {octets[1]} * 65536 + "
            f"{octets[2]} * 256 + {octets[3]} END)")


def packed_time_sql(text: str) -> str:
    """DuckDB expression: 14 leading digits yyyyMMddHHmmss as a timestamp."""
    return (f"(CASE WHEN regexp_matches({text}, '^[0-9]{{14}}') "
            f"THEN try_strptime(substr({text}, 1, 14), '%Y%m%d%H%M%S') END)")


_MATCHED_LINES_SQL = f"""
    nums AS (SELECT {ipv4_number_sql('string_split(line, chr(124))[2]')} AS ip_num,
                    string_split(line, chr(124)) AS f
             FROM access_lines),
    matched AS (SELECT nums.*, r.province FROM nums JOIN ip_rules r
                ON nums.ip_num BETWEEN r.start_num AND r.end_num)"""

REQUESTS_BY_PROVINCE_SQL = f"""
WITH {_MATCHED_LINES_SQL}
SELECT province, count(*)::BIGINT AS n FROM matched GROUP BY province
"""

REQUESTS_BY_PROVINCE_DAY_SQL = f"""
WITH {_MATCHED_LINES_SQL}
SELECT CAST({packed_time_sql('f[1]')} AS DATE) AS day, province, count(*)::BIGINT AS n
FROM matched WHERE {packed_time_sql('f[1]')} IS NOT NULL
GROUP BY 1, 2
"""

DISTINCT_IPS_BY_PROVINCE_SQL = f"""
WITH {_MATCHED_LINES_SQL}
SELECT province, count(*)::BIGINT AS requests, count(DISTINCT ip_num)::BIGINT AS ips
FROM matched GROUP BY province
"""

TOP_CLIENT_IPS_SQL = f"""
WITH {_MATCHED_LINES_SQL},
per_ip AS (SELECT ip_num, count(*) AS n FROM nums WHERE ip_num IS NOT NULL GROUP BY ip_num),
best AS (SELECT ip_num, n, row_number() OVER (ORDER BY n DESC, ip_num) AS rank
         FROM per_ip QUALIFY rank <= 10)
SELECT rank::INTEGER AS rank,
       concat_ws('.', ip_num // 16777216, (ip_num // 65536) % 256, (ip_num // 256) % 256,
                 ip_num % 256) AS ip,
       n::BIGINT AS n, r.province
FROM best LEFT JOIN ip_rules r ON best.ip_num BETWEEN r.start_num AND r.end_num
"""

STATUS_MIX_BY_HOST_SQL = """
WITH l AS (SELECT string_split(line, chr(124)) AS f FROM access_lines)
SELECT f[3] AS host, f[5] AS status, count(*)::BIGINT AS n
FROM l WHERE len(f) >= 5 GROUP BY 1, 2
"""

HOURLY_REQUESTS_SQL = f"""
WITH l AS (SELECT string_split(line, chr(124)) AS f FROM access_lines),
t AS (SELECT date_trunc('hour', {packed_time_sql('f[1]')}) AS hour, f[3] AS host
      FROM l WHERE len(f) >= 3)
SELECT hour, count(*)::BIGINT AS requests, count(DISTINCT host)::BIGINT AS hosts
FROM t WHERE hour IS NOT NULL GROUP BY hour
"""

CLIENT_VISITS_SQL = f"""
WITH l AS (SELECT string_split(line, chr(124)) AS f FROM access_lines),
r AS (SELECT {ipv4_number_sql('f[2]')} AS ip_num, f[3] AS host,
             epoch_us({packed_time_sql('f[1]')}) + CAST(substr(f[1], 15, 6) AS BIGINT) AS us
      FROM l WHERE len(f) >= 8 AND regexp_matches(f[1], '^[0-9]{{20}}')),
g AS (SELECT *, CASE WHEN us - lag(us) OVER w <= 1800000000 THEN 0 ELSE 1 END AS new
      FROM r WHERE ip_num IS NOT NULL AND us IS NOT NULL WINDOW w AS (PARTITION BY ip_num ORDER BY us)),
v AS (SELECT *, sum(new) OVER (PARTITION BY ip_num ORDER BY us) AS visit FROM g)
SELECT ip_num, make_timestamp(min(us)) AS started_at, make_timestamp(max(us)) AS ended_at,
       count(*)::BIGINT AS requests, count(DISTINCT host)::BIGINT AS hosts
FROM v GROUP BY ip_num, visit
"""

IP_RULES_COVERAGE_SQL = """
SELECT province, count(*)::BIGINT AS rules,
       sum(CASE WHEN start_num <= end_num THEN end_num - start_num + 1 ELSE 0 END)::BIGINT
           AS addresses,
       min(start_num) AS lowest
FROM ip_rules GROUP BY province
"""

VALIDATE_IP_RULES_SQL = f"""
SELECT start_ip, start_num, end_num, 'reversed' AS problem FROM ip_rules
WHERE start_num > end_num
UNION
SELECT start_ip, start_num, end_num, 'out_of_range' FROM ip_rules
WHERE start_num < 0 OR end_num < 0 OR start_num > 4294967295 OR end_num > 4294967295
UNION
SELECT start_ip, start_num, end_num, 'text_mismatch' FROM ip_rules
WHERE NOT (coalesce({ipv4_number_sql('start_ip')} = start_num, false)
           AND coalesce({ipv4_number_sql('end_ip')} = end_num, false))
UNION
SELECT a.start_ip, a.start_num, a.end_num, 'overlap' FROM ip_rules a JOIN ip_rules b
ON greatest(a.start_num, b.start_num, 0) <= least(a.end_num, b.end_num, 4294967295)
AND (a.start_ip, a.start_num, a.end_num) IS DISTINCT FROM (b.start_ip, b.start_num, b.end_num)
"""

IP_PROVINCE_LOOKUP_SQL = f"""
WITH l AS (SELECT string_split(line, chr(124))[2] AS ip FROM access_lines
           WHERE len(string_split(line, chr(124))) >= 2),
n AS (SELECT ip, {ipv4_number_sql('ip')} AS ip_num FROM l)
SELECT n.ip, n.ip_num, r.start_num IS NOT NULL AS matched, r.province, r.city, r.isp
FROM n LEFT JOIN ip_rules r ON n.ip_num BETWEEN r.start_num AND r.end_num
"""

LOOKUP_OUTCOMES_SQL = f"""
WITH l AS (SELECT string_split(line, chr(124)) AS f FROM access_lines),
n AS (SELECT len(f) AS k, {ipv4_number_sql('f[2]')} AS ip_num FROM l),
o AS (SELECT CASE WHEN k < 2 THEN 'short' WHEN ip_num IS NULL THEN 'invalid_ip'
                  WHEN EXISTS (SELECT 1 FROM ip_rules r
                               WHERE n.ip_num BETWEEN r.start_num AND r.end_num)
                  THEN 'matched' ELSE 'no_rule' END AS outcome FROM n)
SELECT outcome, count(*)::BIGINT AS n FROM o GROUP BY outcome
"""

PARSE_ACCESS_LOG_SQL = f"""
WITH l AS (SELECT string_split(line, chr(124)) AS f FROM access_lines)
SELECT CASE WHEN regexp_matches(f[1], '^[0-9]{{20}}')
            THEN try_strptime(substr(f[1], 1, 14), '%Y%m%d%H%M%S')
                 + to_microseconds(CAST(substr(f[1], 15, 6) AS BIGINT)) END AS requested_at,
       f[2] AS ip, {ipv4_number_sql('f[2]')} AS ip_num, f[3] AS host, f[4] AS path,
       CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END
           AS status,
       CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') THEN TRY_CAST(f[6] AS BIGINT) END
           AS bytes,
       f[7] AS agent, f[8] AS referer
FROM l WHERE len(f) >= 8
"""

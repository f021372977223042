"""Site click log: visits per URL, host and day, and top-n URL reports.

Lines are ``stamp<TAB>url[<TAB>...]``.  A visit is a line with at least two
fields and a non-empty URL; URLs are counted verbatim (case, query, fragment
and spaces kept).  Reports count visits per distinct URL first and derive
the host afterwards, so host extraction runs once per URL instead of once per
line and every later step works on the much smaller per-URL table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import field, field_count, packed_time, split_fields, url_host, utc_day
from ..operators.ranking import top_k, top_n_per_group
from ..operators.sketches import approx_distinct
from ..session import scratch_path
from ..sinks.files import write_text_per_key
from ..sinks.parsed import Parsed, store_parsed
from ..sources.tables import read_table

# Site prefixes of the prefix report: textual, case-sensitive, scheme included.
DEFAULT_PREFIXES = ("http://java.learn.example", "http://php.learn.example",
                    "http://net.learn.example")


def parse_url_log(lines: DataFrame, line_col: str = "line") -> Parsed:
    """Typed visits ``(visited_at, url, host)``; lines without a URL are rejected."""
    f = F.col("_f")
    return Parsed(lines.withColumn("_f", split_fields(line_col, "\t")), (field_count(f) >= 2) & (field(f, 1) != ""), {
        "visited_at": packed_time(field(f, 0)),
        "url": field(f, 1),
        "host": url_host(field(f, 1))}, [line_col])


def visit_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(stamp, url)`` of every visit line."""
    f = lines.select(split_fields(line_col, "\t").alias("f"))
    return (f.where(field_count("f") >= 2)
            .select(field("f", 0).alias("stamp"), field("f", 1).alias("url"))
            .where(F.col("url") != ""))


def count_url_visits(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(url, n)``: visits per distinct URL."""
    return visit_fields(lines, line_col).groupBy("url").agg(F.count(F.lit(1)).alias("n"))


def counts_with_host(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(host, url, n)`` for URLs that have a host."""
    counts = count_url_visits(lines, line_col).withColumn("host", url_host("url"))
    return counts.where(F.col("host").isNotNull()).select("host", "url", "n")


def rank_urls_per_host(lines: DataFrame, n: int = 3, line_col: str = "line") -> DataFrame:
    """``(host, url, n, rank)``: the n most visited URLs of every host."""
    ranked = top_n_per_group(counts_with_host(lines, line_col), ["host"],
                             [F.col("n").desc(), F.col("url").asc()], n)
    return ranked.select("host", "url", "n", F.col("rank").cast("int").alias("rank"))


def rank_urls_per_prefix(lines: DataFrame, prefixes=DEFAULT_PREFIXES, n: int = 3,
                         line_col: str = "line") -> DataFrame:
    """``(prefix, url, n, rank)``: the n most visited URLs for every listed prefix.

    The prefix list is a parameter, so matching is a per-row expression (no
    join): each URL is exploded into the prefixes it starts with.
    """
    counts = count_url_visits(lines, line_col)
    candidates = F.array(*[F.lit(p) for p in prefixes])
    matched = counts.select(
        F.explode(F.filter(candidates, lambda p: F.col("url").startswith(p))).alias("prefix"),
        "url", "n")
    ranked = top_n_per_group(matched, ["prefix"], [F.col("n").desc(), F.col("url").asc()], n)
    return ranked.select("prefix", "url", "n", F.col("rank").cast("int").alias("rank"))


def count_host_visits(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(host, visits, urls)``."""
    return counts_with_host(lines, line_col).groupBy("host").agg(
        F.sum("n").cast("long").alias("visits"), F.count(F.lit(1)).alias("urls"))


def rank_urls_overall(lines: DataFrame, k: int = 10, line_col: str = "line") -> DataFrame:
    """``(rank, url, n)``: the k most visited URLs of all sites."""
    best = top_k(count_url_visits(lines, line_col), [F.col("n").desc(), F.col("url").asc()], k)
    return best.select("rank", "url", "n")


def gather_host_url_lists(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(host, urls)``: every URL of a host with its count, busiest first.

    Visits are counted per URL (combined map-side) before the lists are
    gathered, so a list holds one entry per distinct URL of its host: its
    size is bounded by the site's number of pages, not by its traffic.
    """
    item = F.struct((-F.col("n")).alias("k"), F.col("url").alias("url"), F.col("n").alias("n"))
    lists = counts_with_host(lines, line_col).groupBy("host") \
        .agg(F.sort_array(F.collect_list(item)).alias("items"))
    return lists.select("host", F.transform(
        "items", lambda x: F.struct(x["url"].alias("url"), x["n"].alias("n"))).alias("urls"))


def count_daily_host_visits(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(day, host, visits)`` by the UTC day of the line stamp."""
    v = visit_fields(lines, line_col).select(
        utc_day(packed_time("stamp")).alias("day"), "url")
    per_url = v.where(F.col("day").isNotNull()).groupBy("day", "url") \
        .agg(F.count(F.lit(1)).alias("n"))
    with_host = per_url.withColumn("host", url_host("url")).where(F.col("host").isNotNull())
    return with_host.groupBy("day", "host").agg(F.sum("n").cast("long").alias("visits"))


def estimate_distinct_urls_per_host(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(host, urls_est)`` from a mergeable HLL sketch per host."""
    v = visit_fields(lines, line_col).withColumn("host", url_host("url"))
    return v.where(F.col("host").isNotNull()).groupBy("host") \
        .agg(approx_distinct("url").alias("urls_est"))


def write_host_folders(ranked: DataFrame, path: str) -> None:
    """Write ``url<TAB>n<TAB>rank`` lines, one folder per host, in rank order."""
    value = F.concat_ws("\t", "url", F.col("n").cast("string"), F.col("rank").cast("string"))
    write_text_per_key(ranked, "host", ["rank"], value, path)


def read_host_folders(spark: SparkSession, path: str) -> DataFrame:
    """``(host, line_no, line)`` of the folders that ``write_host_folders`` wrote.

    A line ends after its rank, so a line break inside a URL does not divide it.
    """
    files = spark.read.schema("value string, host string").text(path, wholetext=True)
    lines = F.regexp_extract_all("value", F.lit(r"(?s)(.*?\t[0-9]+\t[0-9]+)\n"), F.lit(1))
    return files.select("host", F.posexplode(lines).alias("i", "line")).select(
        "host", (F.col("i") + 1).cast("int").alias("line_no"), "line")


# Jobs over a folder of tables.

def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "url_lines")


def parse_url_log_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed visit rows, stored beside the lines without a URL."""
    return store_parsed(parse_url_log(_lines(spark, tables_dir)), scratch_path(spark, "visits")).accepted()


def top_urls_per_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most visited URLs of each host."""
    return rank_urls_per_host(_lines(spark, tables_dir))


def top_urls_per_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most visited URLs for each listed site prefix."""
    return rank_urls_per_prefix(_lines(spark, tables_dir))


def top_urls_host_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three URLs per host, also written as one text folder per host."""
    folder = scratch_path(spark, "top-urls-by-host")
    # The folders and the result share one pass over the log: only three rows per host are kept.
    ranked = rank_urls_per_host(_lines(spark, tables_dir)).checkpoint()
    write_host_folders(ranked, folder)
    return ranked


def host_folder_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines of each host's folder of top URLs, as read back from the written files."""
    folder = scratch_path(spark, "host-folders")
    write_host_folders(rank_urls_per_host(_lines(spark, tables_dir)), folder)
    return read_host_folders(spark, folder)


def url_visits_per_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits and distinct URLs per host."""
    return count_host_visits(_lines(spark, tables_dir))


def top_urls_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most visited URLs."""
    return rank_urls_overall(_lines(spark, tables_dir))


def host_url_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every host's URLs with counts as one ordered list."""
    return gather_host_url_lists(_lines(spark, tables_dir))


def daily_host_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per host and UTC day."""
    return count_daily_host_visits(_lines(spark, tables_dir))


def approx_distinct_urls_per_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimate of distinct URLs per host."""
    return estimate_distinct_urls_per_host(_lines(spark, tables_dir))


# Reference SQL (DuckDB dialect).

HOST_SQL = ("nullif(regexp_extract(url, "
            "'^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1), '')")

_VISITS_SQL = """
    l AS (SELECT string_split(line, chr(9)) AS f FROM url_lines),
    v AS (SELECT f[1] AS stamp, f[2] AS url FROM l WHERE len(f) >= 2 AND f[2] <> ''),
    c AS (SELECT url, count(*)::BIGINT AS n FROM v GROUP BY url)"""

TOP_URLS_PER_HOST_SQL = f"""
WITH {_VISITS_SQL},
h AS (SELECT {HOST_SQL} AS host, url, n FROM c),
r AS (SELECT host, url, n, row_number() OVER (PARTITION BY host ORDER BY n DESC, url) AS rank
      FROM h WHERE host IS NOT NULL)
SELECT host, url, n, rank::INTEGER AS rank FROM r WHERE rank <= 3
"""

HOST_FOLDER_LINES_SQL = f"""
SELECT host, rank AS line_no, url || chr(9) || n || chr(9) || rank AS line FROM ({TOP_URLS_PER_HOST_SQL})
"""

TOP_URLS_PER_PREFIX_SQL = f"""
WITH {_VISITS_SQL},
p AS (SELECT unnest(['{DEFAULT_PREFIXES[0]}', '{DEFAULT_PREFIXES[1]}',
                     '{DEFAULT_PREFIXES[2]}']) AS prefix),
r AS (SELECT prefix, url, n, row_number() OVER (PARTITION BY prefix ORDER BY n DESC, url) AS rank
      FROM c JOIN p ON starts_with(c.url, p.prefix))
SELECT prefix, url, n, rank::INTEGER AS rank FROM r WHERE rank <= 3
"""

URL_VISITS_PER_HOST_SQL = f"""
WITH {_VISITS_SQL}
SELECT {HOST_SQL} AS host, sum(n)::BIGINT AS visits, count(*)::BIGINT AS urls
FROM c WHERE {HOST_SQL} IS NOT NULL GROUP BY 1
"""

TOP_URLS_OVERALL_SQL = f"""
WITH {_VISITS_SQL}
SELECT (row_number() OVER (ORDER BY n DESC, url))::INTEGER AS rank, url, n
FROM c ORDER BY n DESC, url LIMIT 10
"""

HOST_URL_LISTS_SQL = f"""
WITH {_VISITS_SQL}
SELECT {HOST_SQL} AS host, list({{'url': url, 'n': n}} ORDER BY n DESC, url) AS urls
FROM c WHERE {HOST_SQL} IS NOT NULL GROUP BY 1
"""

DAILY_HOST_VISITS_SQL = f"""
WITH {_VISITS_SQL}
SELECT CAST(try_strptime(stamp, '%Y%m%d%H%M%S') AS DATE) AS day, {HOST_SQL} AS host,
       count(*)::BIGINT AS visits
FROM v WHERE regexp_full_match(stamp, '[0-9]{{14}}')
  AND try_strptime(stamp, '%Y%m%d%H%M%S') IS NOT NULL AND {HOST_SQL} IS NOT NULL
GROUP BY 1, 2
"""

PARSE_URL_LOG_SQL = f"""
WITH l AS (SELECT string_split(line, chr(9)) AS f FROM url_lines)
SELECT CASE WHEN regexp_full_match(f[1], '[0-9]{{14}}')
            THEN try_strptime(f[1], '%Y%m%d%H%M%S') END AS visited_at,
       f[2] AS url, {HOST_SQL.replace('url', 'f[2]')} AS host
FROM l WHERE len(f) >= 2 AND f[2] <> ''
"""

"""Command-line jobs: each reads raw logs or a stream and writes or prints its report.

Run ``python -m logweave <job> --help`` for the arguments of a job; on a
cluster, submit a launcher that calls ``main()``.  Batch jobs read text folders as their producers
write them; streaming jobs read sockets, message-queue topics or folders of
completed files and keep their state in a checkpoint folder, so a stopped
job resumes where it left off.
"""

from __future__ import annotations

import argparse
import datetime
import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import sinks
from .plans import game_archive, game_stream, geo, kpi, mobility, people, search, web, words
from .session import build_session
from .sinks.parsed import store_parsed
from .sources import search_index, streams
from .sources.tables import read_delimited_rows, read_ip_rule_file, read_lines
from .streaming import game_events, provinces, runner, word_counts
from .streaming.runner import finish as _await

STATION_LOG_COLUMNS = ["phone", "logged", "station", "flag"]
STATION_COLUMNS = ["station", "lon", "lat", "kind"]


def _game_events(spark: SparkSession, args, following_days: int = 0) -> DataFrame:
    """Valid game events; with ``--day`` only that day's and those of the following days.

    From an archive, no other day's files are read.
    """
    last = args.day and args.day + datetime.timedelta(days=following_days)
    if args.archive:
        return game_archive.archived_events(spark, args.input, args.day, last)
    events = kpi.valid_events(read_lines(spark, args.input))
    return kpi.in_period(events, args.day, 1 + following_days) if args.day else events


def _one_day(report: DataFrame, day: datetime.date | None) -> DataFrame:
    return report.where(F.col("day") == F.lit(day)) if day else report


def word_count_job(spark: SparkSession, args) -> None:
    """Word frequencies of a text file or folder; shows the 20 most frequent."""
    tokens = words.explode_words(read_lines(spark, args.input, "text"))
    sinks.show(words.rank_words(words.count_words(tokens)).orderBy("rank"), args.rows)


def leaderboard_job(spark: SparkSession, args) -> None:
    """Person lines ranked by score, then age; prints every row in rank order."""
    ranked = people.rank_leaderboard(people.scored_people(read_lines(spark, args.input)))
    sinks.print_rows(ranked.orderBy("rank"))


def oldest_people_job(spark: SparkSession, args) -> None:
    """The three oldest people via SQL over a view; shown and saved as JSON lines."""
    schema = people.PERSON_SCHEMA if args.schema == "declared" else people.schema_from_record(people.Person)
    typed = people.people_with_schema(read_lines(spark, args.input), schema)
    oldest = people.oldest_people(typed, args.k)
    sinks.show(oldest, args.k)
    sinks.write_json_lines(oldest.drop("rank"), args.output)


def load_people_job(spark: SparkSession, args) -> None:
    """Space-separated person lines, typed and trimmed, appended to a SQL table."""
    rows = people.people_for_table(read_lines(spark, args.input))
    sinks.append_rows(rows, _jdbc_target(args))


def requests_by_province_job(spark: SparkSession, args) -> None:
    """Requests per province appended as ``(location, counts, access_date)`` rows.

    Overlapping rules stop the job before any row is written.
    """
    counts = geo.count_requests_by_province(read_lines(spark, args.access),
                                            read_ip_rule_file(spark, args.rules))
    sinks.append_dated_counts(counts, _jdbc_target(args), args.run_date)


def top_urls_per_host_job(spark: SparkSession, args) -> None:
    """The n most visited URLs of every host of a tab-separated click log."""
    ranked = web.rank_urls_per_host(read_lines(spark, args.input), args.n)
    sinks.print_rows(ranked.orderBy("host", "rank"))


def top_urls_per_prefix_job(spark: SparkSession, args) -> None:
    """The n most visited URLs for each listed site prefix."""
    prefixes = tuple(p for p in args.prefixes.split(",") if p) if args.prefixes \
        else web.DEFAULT_PREFIXES
    ranked = web.rank_urls_per_prefix(read_lines(spark, args.input), prefixes, args.n)
    sinks.print_rows(ranked.orderBy("prefix", "rank"))


def top_urls_host_folders_job(spark: SparkSession, args) -> None:
    """Top URLs per host written as one text folder per host, in rank order."""
    web.write_host_folders(web.rank_urls_per_host(read_lines(spark, args.input), args.n),
                           args.output)


def top_dwell_stations_job(spark: SparkSession, args) -> None:
    """The two stations where each phone stayed longest, with coordinates."""
    log = read_delimited_rows(spark, args.log, STATION_LOG_COLUMNS, ",")
    stations = read_delimited_rows(spark, args.stations, STATION_COLUMNS, ",")
    ranked = mobility.rank_dwell(mobility.pair_dwell(log), stations, args.unit, args.n)
    sinks.print_rows(ranked.orderBy("phone", "rank"))


def daily_new_users_job(spark: SparkSession, args) -> None:
    """Register lines per day (or for one day) of the pipe-separated game log."""
    sinks.print_rows(kpi.count_daily_new_users(_game_events(spark, args)).orderBy("day"))


def daily_game_kpis_job(spark: SparkSession, args) -> None:
    """New users, active users and next-day retention from one read of the game log."""
    report = _one_day(kpi.daily_kpis(_game_events(spark, args, following_days=1)), args.day)
    sinks.print_rows(report.orderBy("day"))


def archive_game_log_job(spark: SparkSession, args) -> None:
    """Stores a game log by day; a log that was loaded before changes nothing. Prints the archive's days."""
    if not game_archive.load_log(read_lines(spark, args.input), args.archive, args.load):
        print("already loaded")
    sinks.print_rows(game_archive.describe_archive(spark, args.archive).orderBy("day"))


PARSERS = {"access": geo.parse_access_log, "clicks": web.parse_url_log, "game": kpi.parse_game_log}


def parse_log_job(spark: SparkSession, args) -> None:
    """Types a text log; typed rows and rejected lines go to two folders below the output."""
    store_parsed(PARSERS[args.kind](read_lines(spark, args.input)), args.output)


def search_events_job(spark: SparkSession, args) -> None:
    """Documents of one event type, the term matched inside the index; prints the count."""
    query = search_index.term_query("event_type", args.event_type)
    docs = search_index.read_index(spark, args.nodes, args.index, query)
    sinks.show(docs, 20)
    print(docs.count())


def search_export_job(spark: SparkSession, args) -> None:
    """The same term match over an exported ``(doc_id, source)`` Parquet table."""
    matches = search.term_matches(spark.read.parquet(args.input), args.event_type)
    sinks.show(matches, 20)
    print(matches.count())


def socket_word_count_job(spark: SparkSession, args) -> None:
    """Words counted within each 5-second batch of a socket stream; no state kept."""
    lines = streams.stream_socket(spark, args.host, args.port, "text")
    _await(lines.writeStream.foreachBatch(_print_batch_counts(args.rows))
           .trigger(processingTime="5 seconds").start())


def _print_batch_counts(rows: int):
    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = words.count_words(words.explode_words(batch))
        print(f"-- batch {batch_id}")
        counts.orderBy(F.col("n").desc(), "word").show(rows, truncate=False)
    return handle


def agent_word_count_job(spark: SparkSession, args) -> None:
    """Per-batch word counts of agent events (UTF-8 bodies) dropped into a folder."""
    events = streams.stream_agent_events(spark, args.source, fmt=args.format)
    lines = words.message_text(events, "body")
    _await(lines.writeStream.foreachBatch(_print_batch_counts(args.rows))
           .trigger(processingTime="5 seconds").start())


def socket_running_word_count_job(spark: SparkSession, args) -> None:
    """Running word totals of a socket stream; lines are stored before they count, so a restart keeps the totals."""
    lines = streams.stream_socket(spark, args.host, args.port, "text", include_timestamp=False)
    every = {"processingTime": "5 seconds"}
    store, output = f"{args.checkpoint}/lines", f"{args.checkpoint}/totals"
    received = word_counts.store_lines(lines, store, every)
    counted = word_counts.run_stored_word_count(spark, store, output, f"{args.checkpoint}/state", every, args.rows)
    spark.streams.awaitAnyTermination()
    for query in (received, counted):
        query.stop()


def topic_running_word_count_job(spark: SparkSession, args) -> None:
    """Running word totals of message-queue topics, resumed from the checkpoint."""
    records = streams.stream_kafka(spark, args.servers, args.topics, args.starting_offsets)
    totals = word_counts.running_counts(words.explode_words(words.message_text(records)))
    _await(sinks.stream_to_console(totals, args.checkpoint, "update", args.rows))


def detect_bursts_job(spark: SparkSession, args) -> None:
    """Flags players using an item implausibly fast, every 10 seconds.

    Each batch's alerts are printed and, with ``--kv-host``, stored as
    ``<user>_<window end ms> -> mean gap ms`` pairs.
    """
    records = streams.stream_kafka(spark, args.servers, args.topic, "earliest")
    store = sinks.redis_client_factory(args.kv_host, args.kv_port) if args.kv_host else None

    def on_alerts(alerts: DataFrame, cleared: DataFrame, batch_id: int) -> None:
        sinks.show(alerts, 20)
        if store is not None:
            sinks.write_key_values(game_stream.alert_key_values(alerts), "key", "value", store)
            sinks.delete_keys(cleared.select(game_stream.alert_key().alias("key")), "key", store)

    stats_dir = args.stats or f"{args.checkpoint.rstrip('/')}-window-stats"
    _await(game_events.run_burst_detector(records, stats_dir, args.checkpoint, on_alerts,
                                          item=args.item,
                                          trigger={"processingTime": "10 seconds"}))


def _trigger(args) -> dict:
    """Every ``--every`` interval, or with ``--once`` all available input, then stop."""
    return {"availableNow": True} if args.once else {"processingTime": args.every}


def province_stream_job(spark: SparkSession, args) -> None:
    """Running requests per province over completed access-log files dropped into a folder.

    Each batch's updated provinces go to ``<output>/batch_id=<n>``; the
    checkpoint remembers the files read and the counts, so a restart neither
    re-reads nor loses a file.
    """
    lines = streams.stream_text_files(spark, args.source)
    query = provinces.run_province_counts(lines, read_ip_rule_file(spark, args.rules),
                                          args.output, args.checkpoint, _trigger(args))
    _await(query)


def player_status_job(spark: SparkSession, args) -> None:
    """Keeps a table of every player's current status over a topic, resumed from the checkpoint."""
    records = streams.stream_kafka(spark, args.servers, args.topic, "earliest")
    _await(game_events.run_player_status(records, args.output, args.checkpoint, _trigger(args)))


def event_code_counts_job(spark: SparkSession, args) -> None:
    """Running game-record counts per event code over a topic, resumed from the checkpoint."""
    records = streams.stream_kafka(spark, args.servers, args.topic, args.starting_offsets)
    _await(game_events.run_running_code_counts(records, args.output, args.checkpoint,
                                               _trigger(args)))


def _jdbc_target(args) -> sinks.JdbcTarget:
    return sinks.JdbcTarget(url=args.url, table=args.table, user=args.user,
                            password=os.environ.get(args.password_env), driver=args.driver,
                            write_partitions=args.write_partitions)


def _jdbc_args(p: argparse.ArgumentParser, table: str) -> None:
    p.add_argument("--url", required=True, help="JDBC URL of the database")
    p.add_argument("--table", default=table)
    p.add_argument("--user")
    p.add_argument("--password-env", default="DATABASE_PASSWORD",
                   help="environment variable that holds the password")
    p.add_argument("--driver", help="JDBC driver class")
    p.add_argument("--write-partitions", type=int, default=None,
                   help="upper bound on concurrent database connections")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="logweave", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="job", required=True)

    def job(name, fn, *arguments):
        p = sub.add_parser(name, help=fn.__doc__.splitlines()[0])
        for a in arguments:
            a(p)
        p.set_defaults(run=fn)
        return p

    p = job("word-count", word_count_job)
    p.add_argument("input")
    p.add_argument("--rows", type=int, default=20)
    job("score-leaderboard", leaderboard_job).add_argument("input")
    p = job("oldest-people", oldest_people_job)
    p.add_argument("input")
    p.add_argument("output")
    p.add_argument("--k", type=int, default=3)
    p.add_argument("--schema", choices=["record", "declared"], default="record",
                   help="type the lines by the record class or by the declared schema")
    p = job("load-people", load_people_job)
    p.add_argument("input")
    _jdbc_args(p, "person")
    p = job("requests-by-province", requests_by_province_job)
    p.add_argument("access", help="folder of pipe-separated access lines")
    p.add_argument("rules", help="pipe-separated IPv4 rule file")
    p.add_argument("--run-date", required=True, help="yyyy-MM-dd stored as access_date")
    _jdbc_args(p, "location_info")
    p = job("top-urls-per-host", top_urls_per_host_job)
    p.add_argument("input")
    p.add_argument("--n", type=int, default=3)
    p = job("top-urls-per-prefix", top_urls_per_prefix_job)
    p.add_argument("input")
    p.add_argument("--prefixes", help="comma-separated site prefixes")
    p.add_argument("--n", type=int, default=3)
    p = job("top-urls-host-folders", top_urls_host_folders_job)
    p.add_argument("input")
    p.add_argument("output")
    p.add_argument("--n", type=int, default=3)
    p = job("top-dwell-stations", top_dwell_stations_job)
    p.add_argument("log", help="folder of comma-separated station-log lines")
    p.add_argument("stations", help="comma-separated station file")
    p.add_argument("--unit", choices=["seconds", "packed"], default="seconds")
    p.add_argument("--n", type=int, default=2)
    for name, fn in (("daily-new-users", daily_new_users_job),
                     ("daily-game-kpis", daily_game_kpis_job)):
        p = job(name, fn)
        p.add_argument("input")
        p.add_argument("--archive", action="store_true", help="input is a folder of archive-game-log")
        p.add_argument("--day", type=datetime.date.fromisoformat, help="yyyy-MM-dd; all days when omitted")
    p = job("archive-game-log", archive_game_log_job)
    p.add_argument("input")
    p.add_argument("archive")
    p.add_argument("--load", help="name of this load; by default the log's content tells loads apart")
    p = job("parse-log", parse_log_job)
    p.add_argument("kind", choices=sorted(PARSERS))
    p.add_argument("input")
    p.add_argument("output")
    p = job("search-events", search_events_job)
    p.add_argument("nodes")
    p.add_argument("index")
    p.add_argument("--event-type", type=int, default=search.LEVEL_UP)
    p = job("search-export", search_export_job)
    p.add_argument("input")
    p.add_argument("--event-type", type=int, default=search.LEVEL_UP)
    for name, fn in (("socket-word-count", socket_word_count_job),
                     ("socket-running-word-count", socket_running_word_count_job)):
        p = job(name, fn)
        p.add_argument("host")
        p.add_argument("port", type=int)
        if fn is socket_running_word_count_job:
            p.add_argument("checkpoint")
        p.add_argument("--rows", type=int, default=10)
    p = job("agent-word-count", agent_word_count_job)
    p.add_argument("source", help="folder the agent writes completed files to")
    p.add_argument("--format", default="parquet")
    p.add_argument("--rows", type=int, default=10)
    p = job("topic-running-word-count", topic_running_word_count_job)
    p.add_argument("servers")
    p.add_argument("topics", help="comma-separated topics")
    p.add_argument("checkpoint")
    p.add_argument("--starting-offsets", default="latest")
    p.add_argument("--rows", type=int, default=10)
    p = job("detect-bursts", detect_bursts_job)
    p.add_argument("servers")
    p.add_argument("topic")
    p.add_argument("item")
    p.add_argument("checkpoint")
    p.add_argument("--stats", help="folder for window statistics")
    p.add_argument("--kv-host")
    p.add_argument("--kv-port", type=int, default=6379)
    p = job("province-stream", province_stream_job)
    p.add_argument("source", help="folder that completed access-log files are moved into")
    p.add_argument("rules", help="pipe-separated IPv4 rule file")
    p.add_argument("checkpoint")
    p.add_argument("output", help="folder for each batch's updated provinces")
    p.add_argument("--every", default="5 seconds")
    p.add_argument("--once", action="store_true", help="process what is there, then stop")
    p = job("event-code-counts", event_code_counts_job)
    p.add_argument("servers")
    p.add_argument("topic")
    p.add_argument("checkpoint")
    p.add_argument("output", help="folder for each batch's updated counts")
    p.add_argument("--starting-offsets", default="earliest")
    p.add_argument("--every", default="5 seconds")
    p.add_argument("--once", action="store_true", help="process what is there, then stop")
    p = job("player-status", player_status_job)
    p.add_argument("servers")
    p.add_argument("topic")
    p.add_argument("checkpoint")
    p.add_argument("output", help="folder of the status table")
    p.add_argument("--every", default="10 seconds")
    p.add_argument("--once", action="store_true", help="process what is there, then stop")
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    session = spark or build_session(app_name=f"logweave-{args.job}")
    args.run(session, args)


__all__ = ["build_parser", "main", "runner"]

if __name__ == "__main__":
    main(sys.argv[1:])

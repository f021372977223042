"""Parsed logs stored with their rejected rows, the game log archive, and evidence documents."""

from __future__ import annotations

import datetime
import os
from collections import Counter

import pytest

from compare import spark_rows
from logweave import jobs
from logweave.plans import game_archive, game_stream, geo, kpi, mobility, search, web, words
from logweave.sinks.parsed import read_parsed, store_parsed
from logweave.sources.tables import read_table

PARSERS = [("access_lines", geo.parse_access_log), ("game_log", kpi.parse_game_log), ("url_lines", web.parse_url_log),
           ("station_log", mobility.parse_station_log), ("game_stream", game_stream.classify_records),
           ("text_messages", words.classify_messages)]


@pytest.mark.parametrize("table,parse", PARSERS, ids=[name for name, _ in PARSERS])
def test_typed_and_rejected_rows_add_up_to_the_input(spark, tables_mid, scratch, table, parse):
    source, path = read_table(spark, tables_mid, table), os.path.join(scratch, table)
    parsed = parse(source)
    stored = store_parsed(parsed, path)
    rejected = spark_rows(stored.rejected())
    assert rejected and not rejected - spark_rows(source)
    assert stored.accepted().count() + sum(rejected.values()) == source.count()
    assert spark_rows(stored.accepted()) == spark_rows(parsed.accepted())
    assert rejected == spark_rows(parsed.rejected()) == spark_rows(read_parsed(spark, path).rejected())
    with pytest.raises(Exception, match="already exists"):
        store_parsed(parsed, path)


# Made-up game log: two days with a repeated line, an impossible date and a short line.
LINES = ["1|2024年3月5日,星期二,9:05:07|1.1.1.1|u1|r|m|3|0|70/800000000",
         "1|2024年3月5日,星期二,9:05:07|1.1.1.1|u1|r|m|3|0|70/800000000",
         "2|2024年3月6日,星期三,10:00:00|1.1.1.1|u1|r|m|4|0|0/800000000",
         "1|2024年2月30日,星期三,10:00:00|1.1.1.1|u2", "2|2024年3月6日"]


def _log(spark, lines):
    return spark.createDataFrame([(line,) for line in lines], "line string")


def _days(spark, archive):
    return {r.day and r.day.day: r.n_lines for r in game_archive.describe_archive(spark, archive).collect()}


def test_a_repeated_load_changes_nothing(spark, scratch):
    assert game_archive.load_log(_log(spark, LINES), scratch)
    assert _days(spark, scratch) == {5: 2, 6: 1, None: 2}
    assert not game_archive.load_log(_log(spark, LINES[::-1]).repartition(3), scratch)
    assert _days(spark, scratch) == {5: 2, 6: 1, None: 2}
    assert Counter(r.line for r in game_archive.rejected_lines(spark, scratch).collect()) == Counter(LINES[3:])
    # One line less is another log.
    assert game_archive.load_log(_log(spark, LINES[1:]), scratch)
    assert _days(spark, scratch) == {5: 3, 6: 2, None: 4}


def test_named_loads_and_one_that_broke_off(spark, scratch):
    assert game_archive.load_log(_log(spark, LINES), scratch, "2024-03-06")
    run = os.path.join(scratch, "load=2024-03-06")
    os.remove(os.path.join(run, os.listdir(run)[0], "_SUCCESS"))
    assert _days(spark, scratch) == {}
    assert game_archive.load_log(_log(spark, LINES), scratch, "2024-03-06")
    assert not game_archive.load_log(_log(spark, LINES), scratch, "2024-03-06")
    assert _days(spark, scratch) == {5: 2, 6: 1, None: 2}
    with pytest.raises(ValueError, match="a load's name"):
        game_archive.load_log(_log(spark, LINES), scratch, "../elsewhere")


def test_a_one_day_report_reads_its_days_only(spark, scratch):
    game_archive.load_log(_log(spark, LINES), scratch)
    day = datetime.date(2024, 3, 6)
    events = game_archive.archived_events(spark, scratch, day, day)
    plan = events._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(accepted" in plan and "day#" in plan.split("PartitionFilters")[1].split("]")[0]
    assert [(r.user_name, r.level) for r in events.collect()] == [("u1", 4)]


@pytest.mark.parametrize("archived", [False, True])
def test_one_day_kpis_from_text_and_archive(spark, scratch, capsys, archived):
    source, archive = os.path.join(scratch, "game.txt"), os.path.join(scratch, "archive")
    with open(source, "w", encoding="utf-8") as out:
        out.write("\n".join(LINES) + "\n")
    if archived:
        jobs.main(["archive-game-log", source, archive], spark=spark)
        jobs.main(["archive-game-log", source, archive], spark=spark)
        assert capsys.readouterr().out.count("already loaded") == 1
    arguments = [archive, "--archive"] if archived else [source]
    jobs.main(["daily-game-kpis", *arguments, "--day", "2024-03-05"], spark=spark)
    assert capsys.readouterr().out.split() == ["2024-03-05", "2", "1", "2", "1.0"]


def test_documents_of_flagged_users(spark):
    # Made-up documents: an escaped name, a nested user, a number and a name within a longer one.
    docs = spark.createDataFrame([
        ("1", '{"user": "王1", "level": 3}'), ("2", '{"user": "\\u738b1"}'), ("3", '{"detail": {"user": "王1"}, "user": "x"}'),
        ("4", '{"user": 7}'), ("5", '{"user": "王12"}'), ("6", '{"user": "a\\"b"}'), ("7", "{broken"), ("8", '{"x": "王1"}')],
        "doc_id string, source string")
    users = spark.createDataFrame([("王1", 2), ("7", 1), ('a"b', 4)], "user_name string, alerts long")
    for most_listed in (10, 1):
        found = search.documents_of_users(docs, users, most_listed)
        assert sorted((r.doc_id, r.user_name, r.alerts) for r in found.collect()) == [
            ("1", "王1", 2), ("2", "王1", 2), ("6", 'a"b', 4)]
    plan = search.documents_of_users(docs, users)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("exists(split(source") < plan.index("LogicalRDD") and "exists(split(source" in plan


def test_a_line_break_in_a_url_does_not_divide_a_line(spark, scratch):
    ranked = spark.createDataFrame([("7", "http://7/a\nb", 5, 1), ("7", "http://7/c", 3, 2), ("h", "http://h/", 1, 1)],
                                   "host string, url string, n long, rank int")
    path = os.path.join(scratch, "hosts")
    web.write_host_folders(ranked, path)
    assert sorted(map(tuple, web.read_host_folders(spark, path).collect())) == [
        ("7", 1, "http://7/a\nb\t5\t1"), ("7", 2, "http://7/c\t3\t2"), ("h", 1, "http://h/\t1\t1")]

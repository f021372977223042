"""Sinks and command-line jobs over small inputs written by the tests."""

from __future__ import annotations

import datetime
import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from logweave import jobs, sinks
from logweave.operators.range_join import OverlappingRangesError
from logweave.sinks import jdbc
from logweave.sources.tables import read_ip_rule_file


def _write(path, lines, newline="\n"):
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(newline.join(lines) + newline)
    return path


def test_json_lines_need_a_new_folder_and_skip_nulls(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (2, None)], "id int, name string")
    out = os.path.join(scratch, "people")
    sinks.write_json_lines(df, out)
    rows = [json.loads(line) for f in glob.glob(f"{out}/part-*") for line in open(f)]
    assert sorted(rows, key=lambda r: r["id"]) == [{"id": 1, "name": "a"}, {"id": 2}]
    with pytest.raises(Exception, match="already exists"):
        sinks.write_json_lines(df, out)


def test_text_per_key_keeps_each_key_together_in_order(spark, scratch):
    rows = [("h1", 3, "c"), ("h1", 1, "a"), ("h2", 1, "x"), ("h1", 2, "b"), ("h2", 2, "y")]
    df = spark.createDataFrame(rows, "host string, rank int, url string")
    out = os.path.join(scratch, "per-host")
    sinks.write_text_per_key(df, "host", ["rank"], F.col("url"), out)
    for host, want in (("h1", ["a", "b", "c"]), ("h2", ["x", "y"])):
        files = sorted(glob.glob(f"{out}/host={host}/part-*"))
        assert len(files) == 1
        assert open(files[0]).read().split() == want


def file_store_factory(folder):
    """A made-up key-value client for the test: one file of SETs per client.

    The class is defined inside the factory so that it travels to the Python
    workers by value.
    """
    class FileStore:
        def __init__(self):
            import uuid
            self.fh = open(os.path.join(folder, uuid.uuid4().hex), "w")

        def set(self, key, value):
            self.fh.write(json.dumps([key, value]) + "\n")

        def close(self):
            self.fh.close()

    return FileStore


def test_key_values_one_client_per_partition_every_pair_sent(spark, scratch):
    store = os.path.join(scratch, "kv")
    os.makedirs(store)
    df = spark.createDataFrame([(f"u{i % 7}", i) for i in range(100)], "k string, v int") \
        .repartition(4)
    sinks.write_key_values(df, "k", "v", file_store_factory(store))
    files = os.listdir(store)
    assert 1 <= len(files) <= 4
    pairs = [json.loads(line) for f in files for line in open(os.path.join(store, f))]
    assert len(pairs) == 100
    assert {k for k, _ in pairs} == {f"u{i}" for i in range(7)}
    assert all(isinstance(v, str) for _, v in pairs)


def test_dated_counts_carry_the_run_date_not_a_data_date(spark):
    counts = spark.createDataFrame([("p1", 5), (None, 2)], "province string, n bigint")
    rows = jdbc.dated_counts(counts, "2024-03-09").collect()
    assert {(r.location, r.counts, r.access_date) for r in rows} == {
        ("p1", 5, datetime.date(2024, 3, 9)), (None, 2, datetime.date(2024, 3, 9))}
    with pytest.raises(ValueError):
        jdbc.dated_counts(counts, "09/03/2024")


def test_jdbc_append_errors_reach_the_caller(spark):
    df = spark.createDataFrame([(1,)], "id int")
    target = sinks.JdbcTarget(url="jdbc:no-such-database://nowhere/x", table="t")
    with pytest.raises(Exception):
        sinks.append_rows(df, target)


def test_jdbc_properties_come_from_the_caller():
    target = sinks.JdbcTarget(url="jdbc:x", table="t", user="u", password="p",
                              write_partitions=8)
    assert target.properties() == {"batchsize": "1000", "user": "u", "password": "p",
                                   "numPartitions": "8"}


def _rules_file(scratch, overlapping=False):
    # Made-up ranges for the test: 10.0.0.0/24 and 10.0.1.0/24, plus a range
    # overlapping the first when asked.
    lines = ["10.0.0.0|10.0.0.255|167772160|167772415|Asia|CN|P1|C1||isp1|001",
             "10.0.1.0|10.0.1.255|167772416|167772671|Asia|CN|P2|C2||isp2|002"]
    if overlapping:
        lines.append("10.0.0.128|10.0.1.10|167772288|167772426|Asia|CN|P3|C3||isp3|003")
    return _write(os.path.join(scratch, "rules.txt"), lines)


def test_rule_file_reads_as_the_rule_table(spark, scratch):
    rules = read_ip_rule_file(spark, _rules_file(scratch))
    got = {(r.start_num, r.end_num, r.province, r.isp) for r in rules.collect()}
    assert got == {(167772160, 167772415, "P1", "isp1"), (167772416, 167772671, "P2", "isp2")}


def test_requests_by_province_stops_on_overlapping_rules(spark, scratch):
    access = _write(os.path.join(scratch, "access.txt"),
                    ["20240301000000000000000|10.0.0.5|h|/|200|1|a|-|"])
    args = jobs.build_parser().parse_args(
        ["requests-by-province", access, _rules_file(scratch, overlapping=True),
         "--run-date", "2024-03-01", "--url", "jdbc:no-such-database://nowhere/x"])
    with pytest.raises(OverlappingRangesError):
        args.run(spark, args)


def test_word_count_job_shows_most_frequent_first(spark, scratch, capsys):
    # Made-up lines: "b" three times, "a" twice, one empty token from "a  b".
    path = _write(os.path.join(scratch, "words.txt"), ["b a", "a  b", "b"])
    jobs.main(["word-count", path], spark=spark)
    out = capsys.readouterr().out
    body = [line for line in out.splitlines() if line.startswith("|") and "word" not in line]
    assert [c.strip() for c in body[0].strip("|").split("|")][:2] == ["b", "3"]


def test_daily_new_users_job_for_one_day(spark, scratch, capsys):
    # Made-up game-log lines: two registers on March 5th (one repeated), one login.
    lines = ["1|2024年3月5日,星期二,9:05:07|1.1.1.1|u1|r|m|1|0|0/800000000",
             "1|2024年3月5日,星期二,9:05:07|1.1.1.1|u1|r|m|1|0|0/800000000",
             "2|2024年3月6日,星期三,10:00:00|1.1.1.1|u1|r|m|1|0|0/800000000",
             "1|2024年3月6日,星期三,10:00:00|1.1.1.1|u2|r|m|1|0|0/800000000"]
    path = _write(os.path.join(scratch, "game.txt"), lines)
    jobs.main(["daily-new-users", path, "--day", "2024-03-05"], spark=spark)
    assert capsys.readouterr().out.split() == ["2024-03-05", "2"]


def test_top_dwell_stations_job_reads_crlf_files(spark, scratch, capsys):
    # Made-up visits: phone 1 stays 100 s at A and 50 s at B; station C is unknown.
    log = _write(os.path.join(scratch, "log.txt"),
                 ["1,20240301000000,A,1", "1,20240301000140,A,0",
                  "1,20240301001000,B,1", "1,20240301001050,B,0",
                  "1,20240301002000,C,1", "1,20240301003000,C,0"], newline="\r\n")
    stations = _write(os.path.join(scratch, "stations.txt"),
                      ["A,116.1,39.1,1", "B,116.2,39.2,2"], newline="\r\n")
    jobs.main(["top-dwell-stations", log, stations], spark=spark)
    rows = [line.split("\t") for line in capsys.readouterr().out.splitlines()]
    assert [(r[1], r[2], r[5]) for r in rows] == [("A", "100", "1"), ("B", "50", "2")]


def test_host_folders_job_writes_one_folder_per_host(spark, scratch):
    # Made-up click lines on two hosts.
    lines = ["20240301000000\thttp://a.example/1", "20240301000001\thttp://a.example/1",
             "20240301000002\thttp://a.example/2", "20240301000003\thttp://b.example/x"]
    path = _write(os.path.join(scratch, "clicks.txt"), lines)
    out = os.path.join(scratch, "by-host")
    jobs.main(["top-urls-host-folders", path, out], spark=spark)
    hosts = sorted(os.path.basename(p) for p in glob.glob(f"{out}/host=*"))
    assert hosts == ["host=a.example", "host=b.example"]
    a_lines = open(glob.glob(f"{out}/host=a.example/part-*")[0]).read().splitlines()
    assert a_lines == ["http://a.example/1\t2\t1", "http://a.example/2\t1\t2"]


def test_oldest_people_job_shows_and_saves_json_once(spark, scratch, capsys):
    # Made-up person lines, including a bad age and a short line.
    path = _write(os.path.join(scratch, "people.txt"),
                  ["1,ann,30", "2,bob,41", "3,cy,x", "4,dee,41", "5,eve,19", "6,fay"])
    out = os.path.join(scratch, "oldest")
    jobs.main(["oldest-people", path, out], spark=spark)
    rows = [json.loads(line) for f in sorted(glob.glob(f"{out}/part-*")) for line in open(f)]
    assert sorted((r["id"], r["name"], r["age"]) for r in rows) == [
        (1, "ann", 30), (2, "bob", 41), (4, "dee", 41)]
    assert "bob" in capsys.readouterr().out
    with pytest.raises(Exception, match="already exists"):
        jobs.main(["oldest-people", path, out], spark=spark)


def test_leaderboard_job_prints_every_row_in_rank_order(spark, scratch, capsys):
    # Made-up person lines: id,name,age,score or space-separated.
    path = _write(os.path.join(scratch, "scores.txt"),
                  ["1,a,30,90", "2 b 20 90", "3,c,25,95", "4,d,x,99"])
    jobs.main(["score-leaderboard", path], spark=spark)
    rows = [line.split("\t") for line in capsys.readouterr().out.splitlines()]
    assert [(r[0], r[1]) for r in rows] == [("1", "c"), ("2", "b"), ("3", "a")]


def test_search_export_job_counts_term_matches(spark, scratch, capsys):
    # Made-up index documents: number and string event types, a float and a broken source.
    docs = spark.createDataFrame(
        [("d1", '{"event_type": 4}'), ("d2", '{"event_type": "4"}'),
         ("d3", '{"event_type": 4.5}'), ("d4", '{"event_type": 5}'), ("d5", "{oops")],
        "doc_id string, source string")
    path = os.path.join(scratch, "docs")
    docs.write.parquet(path)
    jobs.main(["search-export", path, "--event-type", "4"], spark=spark)
    assert capsys.readouterr().out.splitlines()[-1] == "2"


def test_prefix_job_lists_each_prefix_separately(spark, scratch, capsys):
    # Made-up click lines; one URL matches two prefixes.
    lines = ["20240301000000\thttp://a.example/x", "20240301000001\thttp://a.example/x",
             "20240301000002\thttp://a.example/y", "20240301000003\thttp://b.example/z"]
    path = _write(os.path.join(scratch, "clicks.txt"), lines)
    jobs.main(["top-urls-per-prefix", path, "--prefixes",
               "http://a.example,http://a.example/x", "--n", "1"], spark=spark)
    rows = [tuple(line.split("\t")) for line in capsys.readouterr().out.splitlines()]
    assert rows == [("http://a.example", "http://a.example/x", "2", "1"),
                    ("http://a.example/x", "http://a.example/x", "2", "1")]


def test_province_stream_job_resumes_over_new_files(spark, scratch):
    from logweave.streaming import runner
    src = os.path.join(scratch, "incoming")
    os.makedirs(src)
    rules = _rules_file(scratch)
    ckpt, out = os.path.join(scratch, "ckpt"), os.path.join(scratch, "out")
    line = "20240301000000000000000|{ip}|h|/|200|1|a|-|"
    _write(os.path.join(src, "a.log"), [line.format(ip="10.0.0.1"), line.format(ip="10.0.1.9"),
                                         line.format(ip="bad")])
    argv = ["province-stream", src, rules, ckpt, out, "--once"]
    jobs.main(argv, spark=spark)
    _write(os.path.join(src, "b.log"), [line.format(ip="10.0.0.200")])
    jobs.main(argv, spark=spark)
    jobs.main(argv, spark=spark)
    got = dict(runner.latest_per_key(spark, out, ["province"], ["n"]).collect())
    assert got == {"P1": 2, "P2": 1}


def test_an_unreadable_address_rule_stops_the_job(spark, scratch):
    path = os.path.join(scratch, "bad-rules.txt")
    with open(path, "w") as out:
        out.write("1.0.0.0|1.0.0.255|16777216|16777471|a|b|c|d|e|f|g\n1.0.1.0|1.0.1.255|oops\n")
    with pytest.raises(Exception, match="unreadable address rule: 1.0.1.0"):
        read_ip_rule_file(spark, path).collect()

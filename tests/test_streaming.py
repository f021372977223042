"""Streaming jobs: restarts from the checkpoint, and streams agreeing with batch."""

from __future__ import annotations

import datetime
import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

from logweave.plans import game_stream
from logweave.sources.streams import LINE_SCHEMA, RECORD_SCHEMA, stream_table
from logweave.streaming import game_events, provinces, runner, word_counts

T0 = datetime.datetime(2024, 3, 1, 0, 0, 0)


def _records_file(path, texts, start_s=0):
    """A Parquet file of queue records whose values are ``texts``, one second apart."""
    n = len(texts)
    table = pa.table({
        "key": pa.array([None] * n, pa.binary()),
        "value": pa.array([None if t is None else t.encode() for t in texts], pa.binary()),
        "topic": ["chat"] * n,
        "partition": pa.array([0] * n, pa.int32()),
        "offset": pa.array(range(start_s, start_s + n), pa.int64()),
        "timestamp": pa.array([T0 + datetime.timedelta(seconds=start_s + i) for i in range(n)],
                              pa.timestamp("us", tz="UTC")),
        "timestampType": pa.array([0] * n, pa.int32()),
    })
    pq.write_table(table, path)


def _tokens(texts):
    c = Counter()
    for t in texts:
        if t is not None and t.strip(" "):
            c.update(t.rstrip(" ").split(" "))
    return c


def test_running_word_count_resumes_without_double_counting(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, d) for d in ("src", "out", "ckpt"))
    os.makedirs(src)
    # Made-up message lines, with a doubled space, an all-space line and a null.
    first = ["a b", "b  c", "   ", None, "a"]
    second = ["c c", "d", "a b "]
    _records_file(os.path.join(src, "f1.parquet"), first)

    def run():
        lines = word_counts.message_text(stream_table(spark, src, RECORD_SCHEMA))
        runner.run_to_end(word_counts.running_counts(word_counts.explode_words(lines)),
                          ckpt, runner.batch_folder_writer(out), "update")

    run()
    assert dict(word_counts.running_counts_table(spark, out).collect()) == _tokens(first)
    _records_file(os.path.join(src, "f2.parquet"), second, start_s=100)
    run()
    run()                                   # nothing new: totals must not change
    assert dict(word_counts.running_counts_table(spark, out).collect()) == \
        _tokens(first + second)


def test_batch_word_count_keeps_no_state_between_intervals(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, d) for d in ("src", "out", "ckpt"))
    os.makedirs(src)
    texts = ["x y", "x", "y y", "x", "z", "x x", "y"]   # arrivals at seconds 0..6
    _records_file(os.path.join(src, "f1.parquet"), texts)
    lines = word_counts.message_text(stream_table(spark, src, RECORD_SCHEMA),
                                     keep=("timestamp",))
    query = word_counts.run_batch_word_count(lines, out, ckpt)
    query.awaitTermination()
    got = {(r.batch_start.second, r.word): r.n
           for r in word_counts.batch_counts_table(spark, out).collect()}
    assert got == {(0, "x"): 3, (0, "y"): 3, (0, "z"): 1, (5, "x"): 2, (5, "y"): 1}


def test_province_stream_equals_batch_counts(spark, tables_small, scratch):
    from logweave.plans import geo
    from logweave.sources.tables import read_table
    rules = read_table(spark, tables_small, "ip_rules")
    lines = stream_table(spark, f"{tables_small}/access_lines.parquet", LINE_SCHEMA)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    query = provinces.run_province_counts(lines, rules, out, ckpt)
    query.awaitTermination()
    streamed = set(runner.latest_per_key(spark, out, ["province"], ["n"]).collect())
    batch = set(geo.count_requests_by_province(read_table(spark, tables_small, "access_lines"),
                                               rules).collect())
    assert streamed == batch


def _uses_file(path, uses):
    """Made-up potion uses: pairs of arrival and payload time in seconds after 10:00."""
    start = T0 + datetime.timedelta(hours=10)
    rows = []
    for i, (arrival, payload) in enumerate(uses):
        fields = [""] * 13
        fields[3], fields[7], fields[8] = "11", "player", game_stream.PROTECTION_POTION
        fields[12] = str(start + datetime.timedelta(seconds=payload))
        rows.append({"key": None, "value": "    ".join(fields).encode(), "topic": "game-log", "partition": 0,
                     "offset": i, "timestamp": start + datetime.timedelta(seconds=arrival), "timestampType": 0})
    pq.write_table(pa.Table.from_pylist(rows, pa.schema([
        ("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
        ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32())])), path)


def _detect(spark, scratch, files):
    """The detector over one batch per file, restarted for each; returns its alerts and what it wrote."""
    source, out, ckpt = (os.path.join(scratch, d) for d in ("in", "out", "ckpt"))
    os.makedirs(source)
    written = {}

    def write(alerts, cleared, batch_id):
        written.update({(r.window_start, r.user_name): r.gap_ms for r in alerts.collect()})
        for r in cleared.collect():
            written.pop((r.window_start, r.user_name), None)

    for i, uses in enumerate(files):
        _uses_file(os.path.join(source, f"{i}.parquet"), uses)
        game_events.run_burst_detector(stream_table(spark, source, RECORD_SCHEMA), out, ckpt, write).awaitTermination()
    alerts = {(r.window_start, r.user_name): r.gap_ms for r in game_events.burst_alerts_table(spark, out).collect()}
    assert written == alerts
    return alerts


def test_a_half_filled_window_is_not_judged(spark, scratch):
    # Ten uses 12 s apart reach one window in two batches; half of them look like a burst.
    slow = [[(31, 12 * i) for i in range(5)], [(36, 12 * i) for i in range(5, 10)], [(300, 300)]]
    assert _detect(spark, scratch, slow) == {}


def test_a_burst_far_behind_other_records_is_found(spark, scratch):
    late = [[(0, 0), (3600, 3600)], [(300 + i, 300 + i) for i in range(6)]]
    assert set(_detect(spark, scratch, late).values()) == {833}


def test_a_late_use_withdraws_an_alert(spark, scratch):
    fast = [(1 + i, i) for i in range(5)]
    assert _detect(spark, scratch, [fast, [(300, 300)], [(6, -600)]]) == {}


def test_burst_stream_over_several_batches_equals_the_table(spark, tables_mid, scratch):
    path, source = f"{tables_mid}/game_stream.parquet", os.path.join(scratch, "in")
    records = spark.read.parquet(path)
    records.repartition(3).write.parquet(source)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    stream = spark.readStream.schema(RECORD_SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
    game_events.run_burst_detector(stream, out, ckpt).awaitTermination()
    last = records.agg({"timestamp": "max"}).first()[0]
    batch = {row for row in game_stream.find_bursts(records).collect() if row.window_end <= last}
    assert batch and set(game_events.burst_alerts_table(spark, out).collect()) == batch


def test_old_batches_are_folded_and_no_longer_read(spark, scratch):
    table = runner.RunningTable(scratch, ("k",), ("n",), fold_every=4)
    write = table.writer()
    for batch_id in range(10):
        write(spark.createDataFrame([("all", batch_id), (f"k{batch_id % 3}", batch_id)], "k string, n int"), batch_id)
        if batch_id == 7:
            # A batch that is run again replaces its rows and its snapshot.
            write(spark.createDataFrame([("all", 70), ("k1", 7)], "k string, n int"), batch_id)
    assert dict(table.read(spark).collect()) == {"all": 9, "k0": 9, "k1": 7, "k2": 8}
    folders = {os.path.basename(os.path.dirname(name)) for name in table.read(spark).inputFiles()}
    assert folders == {"7", "batch_id=8", "batch_id=9"}


def test_a_late_batch_reads_only_the_hours_it_touches(spark, scratch):
    source, out, ckpt = (os.path.join(scratch, d) for d in ("in", "out", "ckpt"))
    os.makedirs(source)
    read = []

    def write(alerts, cleared, batch_id):
        read.append({name.split("/hour=")[1].split("/")[0] for name in alerts.inputFiles()})

    # One batch per hour, then one that brings a late use of the second hour.
    for i, uses in enumerate([[(3600 * hour + 60, 0)] for hour in range(6)] + [[(3700, 0), (3600 * 5 + 90, 0)]]):
        _uses_file(os.path.join(source, f"{i}.parquet"), uses)
        game_events.run_burst_detector(stream_table(spark, source, RECORD_SCHEMA), out, ckpt, write).awaitTermination()
    first = int(T0.replace(tzinfo=datetime.timezone.utc).timestamp()) // 3600 + 10
    assert read[5] == {str(first + 4), str(first + 5)}
    assert read[6] == {str(first + 1), str(first + 5)}


def test_socket_totals_survive_a_restart(spark, scratch):
    store, out, ckpt = (os.path.join(scratch, d) for d in ("store", "out", "ckpt"))
    # Made-up lines; each file stands for what the socket sends during one run.
    sent = [["a b", "b  c"], ["a", "d", "c c "], ["b"]]
    for i, lines in enumerate(sent):
        folder = os.path.join(scratch, f"run{i}")
        _records_file_of(folder, lines)
        received = word_counts.message_text(stream_table(spark, folder, RECORD_SCHEMA))
        runner.finish(word_counts.store_lines(received, store))
        if i != 1:  # the second run stops before it has counted what it stored
            runner.finish(word_counts.run_stored_word_count(spark, store, out, ckpt))
    assert dict(word_counts.running_counts_table(spark, out).collect()) == _tokens(sum(sent, []))


def _records_file_of(folder, lines):
    os.makedirs(folder)
    _records_file(os.path.join(folder, "lines.parquet"), lines)


def _status_records(path, rows):
    """Made-up records of (event code, user, payload seconds); all arrive together."""
    texts = []
    for code, user, seconds in rows:
        fields = [""] * 13
        fields[3], fields[7], fields[12] = code, user, str(T0 + datetime.timedelta(seconds=seconds))
        texts.append("    ".join(fields))
    _records_file(path, texts)


def test_player_status_follows_payload_time_over_restarts(spark, scratch):
    source, out, ckpt = (os.path.join(scratch, d) for d in ("in", "out", "ckpt"))
    os.makedirs(source)
    batches = [[("2", "ann", 10), ("3", "bob", 50), ("8", "cat", 5)], [("3", "ann", 5), ("1", "bob", 50), ("8", "bob", 60)],
               [("3", "ann", 20), ("8", "cat", 1)]]
    for i, rows in enumerate(batches):
        _status_records(os.path.join(source, f"{i}.parquet"), rows)
        runner.finish(game_events.run_player_status(stream_table(spark, source, RECORD_SCHEMA), out, ckpt))
    got = {r.user_name: (r.online, r.since and r.since.second, r.last_seen.second)
           for r in game_events.status_table(out).read(spark).collect()}
    assert got == {"ann": (False, 20, 20), "bob": (True, 50, 0), "cat": (None, None, 5)}

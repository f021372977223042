"""Sessions, visits, moves and growth over small rows that the tests make up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from logweave.operators.series import neighbour_pairs
from logweave.plans import geo, kpi, mobility, players

MARCH = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def _game_lines(spark, rows):
    """Lines of (code, day of March, time, user)."""
    return spark.createDataFrame(
        [(f"{code}|2024年3月{day}日,星期五,{time}|1.1.1.1|{user}",) for code, day, time, user in rows], "line string")


def _events(spark, rows):
    return kpi.valid_events(_game_lines(spark, rows))


def _utc(timestamp):
    return timestamp.astimezone(dt.timezone.utc) if timestamp.tzinfo else timestamp.replace(tzinfo=dt.timezone.utc)


def test_neighbours_across_pieces_equal_a_plain_sort(spark):
    rows = [(key, at * at % 997, value) for key in "ab" for at in range(120) for value in (at % 3, 1)]
    events = spark.createDataFrame(rows, "k string, at int, v int")
    pairs = neighbour_pairs(events, ["k"], ["at", "v"], F.floor(F.col("at") / 50))
    got = sorted((r.k, tuple(r.earlier), tuple(r.later)) for r in pairs.collect())
    want = []
    for key in "ab":
        line = sorted({row[1:] for row in rows if row[0] == key})
        want += [(key, a, b) for a, b in zip(line, line[1:])]
    assert got == sorted(want)


def test_a_session_across_midnight_belongs_to_both_days(spark):
    events = _events(spark, [
        ("2", 1, "23:59:50", "night"), ("3", 2, "0:00:20", "night"), ("3", 2, "0:00:20", "night"),
        ("1", 2, "0:00:10", "new"), ("3", 2, "0:00:30", "new"),
        # A logout at the second of the next login ends the session before it; the rest has no partner.
        ("3", 2, "0:01:00", "back"), ("2", 2, "0:00:50", "back"), ("2", 2, "0:01:00", "back"),
        ("2", 3, "5:00:00", "stays"), ("4", 3, "6:00:00", "stays"), ("3", 4, "7:00:00", "other")])
    rows = {r.day.day: (r.players, r.online_seconds, r.peak_online, _utc(r.peak_at))
            for r in players.count_online_players(events).collect()}
    assert rows == {1: (1, 10, 1, MARCH + dt.timedelta(seconds=86390)),
                    2: (3, 50, 2, MARCH + dt.timedelta(days=1, seconds=10))}


def test_growth_laws_hold_and_days_without_players_are_listed(spark):
    rows = [("1", 1, "8:00:00", "a"), ("1", 1, "9:00:00", "b"), ("2", 2, "8:00:00", "a"), ("2", 2, "8:00:00", "a"),
            ("2", 5, "8:00:00", "b"), ("1", 5, "8:00:00", "c"), ("4", 6, "8:00:00", "a"), ("4", 7, "8:00:00", "a")]
    got = {r.day.day: tuple(r)[1:] for r in players.split_active_users(_events(spark, rows)).collect()}
    assert got == {1: (2, 2, 0, 0, 0), 2: (1, 0, 1, 0, 1), 3: (0, 0, 0, 0, 1), 4: (0, 0, 0, 0, 0),
                   5: (2, 1, 0, 1, 0), 6: (0, 0, 0, 0, 2), 7: (0, 0, 0, 0, 0)}
    for day, (active, first, retained, returned, lost) in got.items():
        assert active == first + retained + returned
        assert got.get(day - 1, (0,))[0] == retained + lost
    assert players.split_active_users(_events(spark, [])).count() == 0


def test_funnel_steps_follow_each_other(spark):
    rows = [("12", 1, "7:00:00", "early"), ("1", 1, "8:00:00", "early"), ("4", 1, "8:00:00", "early"),
            ("1", 1, "8:00:00", "buyer"), ("4", 2, "8:00:00", "buyer"), ("12", 3, "8:00:00", "buyer"),
            ("4", 1, "7:00:00", "before"), ("1", 1, "8:00:00", "before"), ("12", 1, "9:00:00", "before"),
            ("1", 4, "8:00:00", "buyer"), ("4", 4, "8:00:00", "never registered")]
    assert [tuple(r)[1:] for r in players.count_funnel_steps(_events(spark, rows)).collect()] == [(3, 2, 1)]


def test_a_gap_of_exactly_thirty_minutes_keeps_a_visit_together(spark):
    def line(seconds, micros, ip, host):
        stamp = (MARCH + dt.timedelta(seconds=seconds)).strftime("%Y%m%d%H%M%S")
        return (f"{stamp}{micros:06}000|{ip}|{host}|/|200|1|a|-|",)

    rows = [line(600, 0, "1.2.3.4", "a"), line(2400, 0, "1.2.3.04", "b"), line(2400, 0, "1.2.3.4", "b"),
            line(4200, 1, "1.2.3.4", "a"), line(4201, 0, "9.9.9.9", "a"), line(0, 0, "256.1.1.1", "a"), ("short|1.2.3.4",)]
    got = sorted((r.ip_num, _utc(r.started_at), _utc(r.ended_at), r.requests, r.hosts)
                 for r in geo.split_into_visits(spark.createDataFrame(rows, "line string")).collect())

    def at(seconds, micros=0):
        return MARCH + dt.timedelta(seconds=seconds, microseconds=micros)

    one, nine = 16909060, 151587081
    assert got == [(one, at(600), at(2400), 3, 2), (one, at(4200, 1), at(4200, 1), 1, 1), (nine, at(4201), at(4201), 1, 1)]


def test_moves_take_ties_by_station_and_ignore_repeats(spark):
    log = [("p", "20240301080000", "B", "1"), ("p", "20240301080000", "A", "1"), ("p", "20240301080000", "A", "1"),
           ("p", "20240303090000", "A", "1"), ("p", "20240303090001", "A", "1"), ("p", "20240303090002", "C", "0"),
           ("q", "20240301080000", "A", "1"), ("q", "20240301080001", "B", "1"), ("q", "20240301080002", None, "1"),
           ("q", "2024030108000", "C", "1"), ("q", "20240230080000", "C", "1")]
    table = spark.createDataFrame(log, "phone string, logged string, station string, flag string")
    assert sorted(map(tuple, mobility.count_station_moves(table).collect())) == [("A", "B", 2, 2), ("B", "A", 1, 1)]


def test_station_load_splits_stays_at_full_hours(spark):
    log = [("p", "20240301075959", "A", "1"), ("p", "20240301080010", "A", "0"), ("q", "20240301080009", "A", "1"),
           ("q", "20240301080009", "A", "1"), ("q", "20240301080020", "A", None), ("r", "20240301080000", "A", "1")]
    table = spark.createDataFrame(log, "phone string, logged string, station string, flag string")
    got = sorted((_utc(r.hour).hour, r.phones, r.attached_seconds, r.peak_phones)
                 for r in mobility.measure_station_load(table).collect())
    assert got == [(7, 1, 1, 1), (8, 2, 21, 2)]


def test_logins_of_one_hour_from_two_provinces(spark):
    rules = spark.createDataFrame([("1.0.0.0", 16777216, 16777471, "north"), ("2.0.0.0", 33554432, 33554687, "south"),
                                   ("3.0.0.0", 50331648, 50331903, None)],
                                  "start_ip string, start_num long, end_num long, province string")

    def login(time, ip, user="u", code="2"):
        return (f"{code}|2024年3月1日,星期五,{time}|{ip}|{user}",)

    lines = [login("8:00:00", "1.0.0.1"), login("8:00:00", "1.0.0.1"), login("8:30:00", "3.0.0.1"),
             login("9:00:00", "2.0.0.2"), login("10:00:01", "1.0.0.9"), login("10:00:02", "2.0.0.9", code="3")]
    got = players.find_distant_logins(spark.createDataFrame(lines, "line string"), rules).collect()
    assert [(r.from_province, r.to_province, _utc(r.to_at).hour) for r in got] == [("north", "south", 9)]

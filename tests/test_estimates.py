"""Sketch estimates against exact counts, and event-time lateness on a stream."""

from __future__ import annotations

import datetime
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from logweave.plans import geo, kpi, web
from logweave.sources.streams import RECORD_SCHEMA, stream_table
from logweave.streaming import game_events, runner

# HLL with 2^14 buckets has a relative standard error of about 0.8%; five
# standard errors, and a couple of values of slack for tiny groups.
REL_BOUND = 0.04
ABS_SLACK = 2


def _close(estimate, exact):
    return abs(estimate - exact) <= max(ABS_SLACK, REL_BOUND * exact)


@pytest.mark.parametrize("approx,exact,key,est_col,exact_col", [
    (geo.approx_distinct_ips_by_province, geo.distinct_ips_by_province, "province",
     "ips_est", "ips"),
    (kpi.approx_daily_active_users, kpi.daily_active_users, "day",
     "active_users_est", "active_users"),
    (web.approx_distinct_urls_per_host, web.url_visits_per_host, "host", "urls_est", "urls"),
])
def test_sketch_estimates_are_close_to_exact(spark, tables_mid, approx, exact, key,
                                             est_col, exact_col):
    want = {r[key]: r[exact_col] for r in exact(spark, tables_mid).collect()}
    got = {r[key]: r[est_col] for r in approx(spark, tables_mid).collect()}
    assert set(got) == set(want)
    bad = {k: (got[k], want[k]) for k in want if not _close(got[k], want[k])}
    assert not bad


def _game_records(path, rows, first_offset):
    """Queue records of item-use events: ``rows`` are (arrival, event time, item)."""
    def value(event_time, item):
        fields = ["x"] * 13
        fields[3], fields[7], fields[8] = "11", "player", item
        fields[12] = event_time.strftime("%Y-%m-%d %H:%M:%S")
        return "    ".join(fields).encode()
    n = len(rows)
    table = pa.table({
        "key": pa.array([None] * n, pa.binary()),
        "value": pa.array([value(t, item) for _, t, item in rows], pa.binary()),
        "topic": ["game-log"] * n,
        "partition": pa.array([0] * n, pa.int32()),
        "offset": pa.array(range(first_offset, first_offset + n), pa.int64()),
        "timestamp": pa.array([a for a, _, _ in rows], pa.timestamp("us", tz="UTC")),
        "timestampType": pa.array([0] * n, pa.int32()),
    })
    pq.write_table(table, path)


def test_hourly_item_use_drops_rows_of_closed_hours(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, d) for d in ("src", "out", "ckpt"))
    os.makedirs(src)
    t = datetime.datetime(2024, 3, 1, 10, 0, 0)
    m = datetime.timedelta(minutes=1)

    def run():
        stream = stream_table(spark, src, RECORD_SCHEMA, max_files_per_trigger=1)
        game_events.run_hourly_item_use(stream, out, ckpt).awaitTermination()

    # First batch: uses at 10:00 and 11:50; the watermark becomes 11:40, which
    # closes the 10:00-11:00 hour.
    _game_records(os.path.join(src, "a.parquet"),
                  [(t, t, "potion"), (t + 110 * m, t + 110 * m, "potion")], 0)
    run()
    # Second batch: 10:30 belongs to the closed hour and is dropped; 11:35 is
    # behind the watermark but its hour is still open, so it counts.
    _game_records(os.path.join(src, "b.parquet"),
                  [(t + 120 * m, t + 30 * m, "potion"), (t + 121 * m, t + 95 * m, "potion"),
                   (t + 122 * m, t + 130 * m, "potion")], 10)
    run()
    got = {(r.window_start.hour, r.item): r.uses for r in runner.latest_per_key(
        spark, out, ["window_start", "window_end", "item"], ["uses"]).collect()}
    assert got == {(10, "potion"): 1, (11, "potion"): 2, (12, "potion"): 1}

"""Operators against brute-force versions on small inputs the tests build."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from logweave.operators.range_join import (OverlappingRangesError, overlapping_ranges,
                                           range_lookup)
from logweave.operators.ranking import global_rank, top_n_per_group


def _ranges(rng, count, bucket_bits):
    """Disjoint random ranges, some spanning several buckets, with gaps between."""
    out, lo = [], 0
    for i in range(count):
        lo += rng.randint(1, 3 << bucket_bits)
        hi = lo + rng.choice([0, 1, rng.randint(0, 4 << bucket_bits)])
        out.append((lo, hi, f"p{i % 5}" if i % 7 else None))
        lo = hi + 1
    return out


@pytest.mark.parametrize("bucket_bits", [4, 16])
@pytest.mark.parametrize("broadcast_max_rows", [0, 10_000_000])
def test_range_lookup_matches_brute_force(spark, bucket_bits, broadcast_max_rows):
    rng = random.Random(7)
    ranges = _ranges(rng, 60, bucket_bits)
    top = ranges[-1][1] + 10
    points = [rng.randint(0, top) for _ in range(400)]
    points += [lo for lo, _, _ in ranges[:10]] + [hi for _, hi, _ in ranges[:10]]
    points += [ranges[3][0]] * 300          # one hot address, a large share of all rows
    points += [None, -5, top + 1000]
    facts = spark.createDataFrame([(i, p) for i, p in enumerate(points)], "id int, p bigint")
    rules = spark.createDataFrame(ranges, "lo bigint, hi bigint, province string")

    got = range_lookup(facts, "p", rules, "lo", "hi", ["province"], how="left",
                       bucket_bits=bucket_bits, broadcast_max_rows=broadcast_max_rows,
                       matched_col="matched").collect()

    def expect(p):
        hits = [r for r in ranges if p is not None and r[0] <= p <= r[1]]
        return (True, hits[0][2]) if hits else (False, None)

    assert len(got) == len(points)
    for row in got:
        assert (row.matched, row.province) == expect(points[row.id])


def test_overlaps_are_found_across_buckets_and_stop_the_lookup(spark):
    rules = spark.createDataFrame(
        [(0, 10, "a"), (11, 20, "b"), (15, 70000, "c"), (200000, 200000, "d"),
         (200000, 200005, "e"), (300000, 300001, "f")],
        "lo bigint, hi bigint, province string")
    flagged = {r.province for r in overlapping_ranges(
        rules, "lo", "hi", ["lo", "hi", "province"]).collect()}
    assert flagged == {"b", "c", "d", "e"}
    facts = spark.createDataFrame([(5,)], "p bigint")
    with pytest.raises(OverlappingRangesError):
        range_lookup(facts, "p", rules, "lo", "hi", ["province"],
                     rule_keys=["lo", "hi", "province"])


def test_global_rank_matches_a_sort(spark):
    rng = random.Random(3)
    rows = [(f"w{rng.randint(0, 50)}", rng.randint(0, 20)) for _ in range(500)]
    rows += [("hot", 5)] * 200                 # many equal keys: the order ends in a tiebreak
    df = spark.createDataFrame([(i, w, n) for i, (w, n) in enumerate(rows)],
                               "id int, word string, n int")
    order = [F.col("n").desc(), F.col("word").asc(), F.col("id").asc()]
    got = [(r.rank, r.id) for r in global_rank(df, order, partitions=7).collect()]
    want = sorted(range(len(rows)), key=lambda i: (-rows[i][1], rows[i][0], i))
    assert sorted(got) == [(k + 1, i) for k, i in enumerate(want)]


def test_top_n_per_group_keeps_n_and_breaks_ties_by_order(spark):
    rows = [("h", f"u{i}", 10) for i in range(50)] + [("h", "z", 99), ("g", "a", 1)]
    df = spark.createDataFrame(rows, "host string, url string, n int")
    got = top_n_per_group(df, ["host"], [F.col("n").desc(), F.col("url").asc()], 3)
    assert sorted((r.host, r.rank, r.url) for r in got.collect()) == [
        ("g", 1, "a"), ("h", 1, "z"), ("h", 2, "u0"), ("h", 3, "u1")]

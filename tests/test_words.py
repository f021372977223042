"""Word reports against a plain Python count of the same records."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq

from logweave.plans import words


def python_tokens(value):
    if value is None:
        return []
    text = value.decode("utf-8", "replace")
    if text and text.strip(" ") == "":
        return []
    return text.rstrip(" ").split(" ")


def python_counts(tables_dir, by_topic=False):
    table = pq.read_table(os.path.join(tables_dir, "text_messages.parquet"),
                          columns=["topic", "value"]).to_pylist()
    counts = Counter()
    for row in table:
        for tok in python_tokens(row["value"]):
            counts[(row["topic"], tok) if by_topic else tok] += 1
    return counts


def test_tokenizer_follows_java_split(spark):
    from pyspark.sql import functions as F
    from logweave.functions import word_tokens
    cases = ["a  b  ", " a", "", "  ", "x\ty", "Data data"]
    df = spark.createDataFrame([(c,) for c in cases], "line string")
    got = [r[0] for r in df.select(word_tokens(F.col("line"))).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], [], ["x\ty"], ["Data", "data"]]


def test_word_count_matches_python(spark, tables_mid):
    want = python_counts(tables_mid)
    rows = words.word_count(spark, tables_mid).collect()
    assert {r["word"]: r["n"] for r in rows} == dict(want)
    ordered = sorted(want.items(), key=lambda kv: (-kv[1], kv[0]))
    by_rank = sorted(rows, key=lambda r: r["rank"])
    assert [r["rank"] for r in by_rank] == list(range(1, len(ordered) + 1))
    assert [(r["word"], r["n"]) for r in by_rank] == ordered


def test_top_words_are_first_rows_of_word_count(spark, tables_mid):
    want = sorted(python_counts(tables_mid).items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    rows = sorted(words.top_words(spark, tables_mid).collect(), key=lambda r: r["rank"])
    assert [(r["rank"], r["word"], r["n"]) for r in rows] == \
        [(i + 1, w, n) for i, (w, n) in enumerate(want)]


def test_word_count_by_topic_matches_python(spark, tables_mid):
    want = python_counts(tables_mid, by_topic=True)
    rows = words.word_count_by_topic(spark, tables_mid).collect()
    assert {(r["topic"], r["word"]): r["n"] for r in rows} == dict(want)


def test_approx_top_words_bounds(spark, tables_mid):
    exact = python_counts(tables_mid)
    total = sum(exact.values())
    rows = words.approx_top_words(spark, tables_mid).collect()
    assert len(rows) <= 100
    got = {r["word"]: r["n_est"] for r in rows}
    for w, c in exact.items():
        if c >= 0.01 * total:
            assert w in got
    for w, est in got.items():
        assert exact[w] <= est <= exact[w] + 0.001 * total
        assert exact[w] >= 0.001 * total

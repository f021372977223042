"""Ranked text search, top inner products and hard negatives, against brute force over small made-up rows."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from logweave.llm.hard_negatives import HyperplaneTree, mine_hard_negatives
from logweave.llm.shared_sums import share_sums
from logweave.llm.text_search import search_texts
from logweave.llm.top_products import ImpactIndex, top_products

_VECTORS = "vec_id long, label int, embedding array<float>, score double, row string, rank int"


def _terms(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda letter: letter[0].lower(), term) for term in found]


def _plain_search(docs, items, k):
    counts = [(i, Counter(_terms(text))) for i, text in docs if i is not None]
    n_docs, total = sum(bool(own) for _, own in counts), sum(own.total() for _, own in counts)
    holders = Counter(term for _, own in counts for term in own)
    found = []
    for item, text in items:
        scores = []
        for doc, own in counts:
            length = 75 + 25 * own.total() * n_docs // max(total, 1)
            scores.append((-sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[term] + 1)))
                * (10 ** 9 * own[term] // (1000 * own[term] + 12 * length)) for term in _terms(text) if own[term]), doc))
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1) if score < 0]
    return sorted(found)


def _search(texts, spark, docs, items, k):
    table = spark.createDataFrame([(i, t, "mine", 7) for i, t in items], "item_id string, text string, doc string, doc_id int")
    return sorted((r.item_id, r["rank"], r.doc_id, r.score) for r in search_texts(texts(docs), table, k).collect())


def test_text_search_equals_brute_force(spark, texts):
    random = np.random.default_rng(5)
    words = [f"w{i}" for i in range(60)] + ["Été", "ÉTÉ", "中文", "İx", "straße"]

    def sentence(n):
        return "-".join(random.choice(words, n, p=np.arange(len(words), 0, -1) / sum(range(len(words) + 1))))

    docs = [(i, sentence(random.integers(1, 60))) for i in range(150)]
    docs += [(200 + i, docs[i % 4][1].upper()) for i in range(30)]
    docs += [(300, None), (301, ""), (302, "., \x00!"), (303, sentence(30_000)), (None, sentence(20))]
    items = [(f"i{i}", sentence(random.integers(1, 40))) for i in range(30)]
    items += [("copy", items[0][1]), ("null", None), ("blank", "?!"), ("unknown", "nowhere"), ("twice", "w1 w1 W1 w2")]
    assert _search(texts, spark, docs, items, 5) == _plain_search(docs, items, 5)


def test_text_search_in_several_passes(spark, texts, monkeypatch):
    docs = [(i, f"a{i % 7} b{i % 3} c") for i in range(40)]
    items = [(f"i{i}", f"a{i} b1 c") for i in range(8)]
    monkeypatch.setattr("logweave.llm.text_search.PASS_ITEMS", 3)
    assert _search(texts, spark, docs, items, 4) == _plain_search(docs, items, 4)


def test_text_search_without_rows(spark, texts):
    assert _search(texts, spark, [], [("i", "a")], 3) == []
    assert _search(texts, spark, [(1, "a")], [], 3) == []


def test_items_that_share_terms_share_sums():
    random = np.random.default_rng(1)
    common = random.choice(200, 40, replace=False).tolist()
    queries = [Counter(common + random.integers(0, 200, 10).tolist()) for _ in range(50)]
    plan, scores = share_sums(queries), random.integers(0, 1000, (200, 9))
    plain = [sum(scores[term] * n for term, n in own.items()) for own in queries]
    assert (plan.evaluate(scores) == plain).all()
    additions = len(plan.terms.members) + sum(len(left) for left, _ in plan.joins) + len(plan.queries.members)
    assert additions < sum(own.total() for own in queries) / 3


def _whole(rows, scale):
    """Usable rows with whole-number vectors."""
    return [(i, label, [math.floor(float(np.float32(x)) * scale) for x in v]) for i, label, v in rows
            if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]


def _best(own, rows, k=None):
    """Rows of the same vector length by falling inner product, then id."""
    scored = [(-sum(a * b for a, b in zip(own[2], row[2])), row[0], row[1])
              for row in rows if row is not own and len(row[2]) == len(own[2])]
    return [(i, -score, label) for score, i, label in sorted(scored, key=lambda r: r[:2])[:k]]


@pytest.fixture(scope="module")
def vector_rows():
    random = np.random.default_rng(11)
    rows = [(i, int(random.integers(0, 4)), random.normal(0, 0.2, 8).tolist()) for i in range(700)]
    rows += [(1000 + i, i % 4, rows[i % 3][2]) for i in range(120)]
    odd = [None, [], [None] * 8, [math.nan] + [0.1] * 7, [math.inf] + [0.1] * 7, [0.0] * 8, [0.5, 0.5], [0.1, -0.2]]
    rows += [(2000 + 20 * i, i % 2, v) for i, v in enumerate(odd)]
    return rows + [(None, 1, [0.3] * 8), (2200, None, [0.3] * 8), (2220, 9, [0.2] * 8), (40, 1, [0.1] * 8)]


def _table(spark, rows):
    return spark.createDataFrame([(i, label, v, 0.5, "mine", 3) for i, label, v in rows], _VECTORS)


def test_top_products_equal_brute_force(spark, vector_rows, monkeypatch):
    monkeypatch.setattr("logweave.llm.vector_blocks.ROW_VALUES", 3000)
    monkeypatch.setattr("logweave.llm.vector_blocks.QUERY_VALUES", 200)
    rows = _whole(vector_rows, 64)
    want = sorted((own[0], rank, i, score) for own in rows if own[0] % 20 == 0
                  for rank, (i, score, _) in enumerate(_best(own, rows, 6), 1))
    found = top_products(_table(spark, vector_rows), F.col("vec_id") % 20 == 0, 6)
    assert sorted(map(tuple, found.collect())) == want
    assert found.count() == len(want)
    assert top_products(_table(spark, []), F.lit(True)).count() == 0


def test_impact_index_stops_early_on_proof():
    random = np.random.default_rng(2)
    centres = random.normal(0, 0.3, (40, 16))
    vectors = np.floor(64 * (centres[random.integers(0, 40, 4000)] + random.normal(0, 0.03, (4000, 16)))).astype(np.int64)
    queries = vectors[:300]
    found = dict(ImpactIndex(vectors).possible_members(queries, 10))
    assert len(found) == 300
    for i, possible in found.items():
        scores = vectors @ queries[i]
        assert set(np.flatnonzero(scores >= np.sort(scores)[-10])) <= set(possible)
        assert len(possible) < 1000


def test_hard_negatives_equal_brute_force(spark, vector_rows, monkeypatch):
    monkeypatch.setattr("logweave.llm.vector_blocks.ROW_VALUES", 3000)
    rows = [row for row in _whole(vector_rows, 256) if row[1] is not None]
    want = []
    for own in rows:
        if own[0] % 20:
            continue
        others = _best(own, rows)
        for positive, high, _ in [row for row in others if row[2] == own[1]][:3]:
            fitting = [row for row in others if row[2] != own[1] and 30 * high <= 100 * row[1] <= 90 * high]
            want += [(own[0], positive, rank, i, high, score) for rank, (i, score, _) in enumerate(fitting[:4], 1)]
    found = mine_hard_negatives(_table(spark, vector_rows), F.col("vec_id") % 20 == 0, 3, 4)
    assert sorted(map(tuple, found.collect())) == sorted(want)
    assert found.count() == len(want)
    assert mine_hard_negatives(_table(spark, []), F.lit(True)).count() == 0


def test_tree_leaves_siblings_out():
    random = np.random.default_rng(4)
    centres = random.normal(0, 80, (30, 6))
    vectors = np.floor(centres[random.integers(0, 30, 3000)] + random.normal(0, 2, (3000, 6))).astype(np.int64)
    tree, scores, ids = HyperplaneTree(vectors), vectors[:25] @ vectors.T, np.arange(3000)
    high = scores.max(axis=1) * 9 // 10
    low = high // 2
    query, row, score = tree.search(vectors[:25], low, high, 5, ids, np.full(25, -1))
    for i in range(25):
        fits = np.flatnonzero((scores[i] >= low[i]) & (scores[i] <= high[i]))
        best = fits[np.lexsort((fits, -scores[i][fits]))][:5]
        assert row[query == i].tolist() == best.tolist() and score[query == i].tolist() == scores[i][best].tolist()

"""Near duplicates of texts and vectors, against brute force over small made-up rows."""

import numpy as np
import xxhash

from logweave.llm import embeddings, simhash
from logweave.llm.blocks import deal_blocks
from logweave.llm.components import connected_components
from logweave.llm.lattice import nearest_lattice_points, neighbour_steps


def _components(near):
    """The smallest index that each row of a boolean link matrix reaches."""
    group = np.arange(len(near))
    while True:
        new = np.array([group[row].min() for row in near])
        if (new == group).all():
            return group
        group = new


def _plain_fingerprint(text):
    words = (text or "").lower().split()
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))


def test_fingerprints_and_groups_equal_brute_force(texts):
    random = np.random.default_rng(3)
    words = [f"w{i}" for i in range(50)]
    rows = [(i, " ".join(random.choice(words, 40))) for i in range(40)]
    rows += [(100 + i, rows[i % 5][1] + " End" * (i % 3)) for i in range(20)]
    rows += [(200, None), (201, ""), (202, "\t \n"), (203, "one"), (204, "ONE"), (None, "one")]
    found = {(r.doc_id, r.fingerprint, r.component_id) for r in simhash.near_duplicates(texts(rows)).collect()}
    prints = np.array([_plain_fingerprint(t) for _, t in rows], np.uint64)
    group = _components(np.bitwise_count(prints[:, None] ^ prints) <= 4)
    ids = [i for i, _ in rows]
    assert found == {(i, f"{int(p):016x}", ids[g]) for i, p, g in zip(ids, prints, group)}


def test_bit_planes_find_exactly_the_near_values():
    random = np.random.default_rng(0)
    values = random.integers(0, 2 ** 63, 200).astype(np.uint64)
    for i in range(1, 200, 3):
        for bit in random.choice(64, random.integers(0, 8), replace=False):
            values[i] = values[i - 1] ^ np.uint64(1 << int(bit))
    for radius in (0, 3, 4, 7):
        bits = np.unpackbits(simhash.within_radius(values, radius).view(np.uint8), axis=1, bitorder="little")
        assert (bits[:, :200] == (np.bitwise_count(values[:, None] ^ values) <= radius)).all()


def test_one_document_of_each_group_stays(texts):
    rows = [(3, "a b c d e"), (1, "a b c d e"), (1, "a b c d e"), (7, "quite another text here"), (None, "x")]
    kept = simhash.keep_one_per_group(texts(rows))
    assert kept.columns == texts([]).columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 7]
    assert simhash.keep_one_per_group(texts([])).count() == 0
    shared_id = [(1, "one text about the sea"), (1, "quite another text here"), (2, "one text about the sea")]
    assert sorted(r.text for r in simhash.keep_one_per_group(texts(shared_id)).collect()) == [
        "one text about the sea", "quite another text here"]


def test_items_of_a_hot_bucket_all_meet(spark):
    entries = spark.range(50).selectExpr("id as item", "id div 40 as bucket")
    cells = {}
    for row in deal_blocks(entries, "item", block_rows=7).collect():
        cells.setdefault((row.bucket, row.cell), []).append(row.item)
    met = {(a, b) for items in cells.values() for a in items for b in items}
    assert met == {(a, b) for a in range(50) for b in range(50) if a // 40 == b // 40}
    assert max(map(len, cells.values())) < 40


def test_components_of_chains_stars_and_rings(spark):
    chain = [(i, i + 1) for i in range(60)]
    star = [(100, i) for i in range(101, 140)]
    ring = [(200 + i, 200 + (i + 7) % 30) for i in range(30)]
    links = spark.createDataFrame([*chain, *star, *ring, (5, 5), (1, 0)], "a long, b long")
    groups = {}
    for row in connected_components(links).collect():
        groups.setdefault(row.component, set()).add(row.node)
    assert sorted(map(sorted, groups.values())) == [list(range(61)), list(range(100, 140)), list(range(200, 230))]
    assert all(name in members for name, members in groups.items())
    assert connected_components(links.limit(0)).count() == 0


def test_lattice_points_are_the_nearest():
    points = np.random.default_rng(1).normal(size=(500, 8)) * 3
    own = nearest_lattice_points(points)
    for step in neighbour_steps():
        assert (((points - own) ** 2).sum(1) <= ((points - own - step) ** 2).sum(1) + 1e-9).all()


def test_vector_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 8)
    random = np.random.default_rng(5)
    base = random.normal(size=(12, 16))
    rows = [(i, (base[i % 12] + 0.12 * random.normal(size=16)).tolist(), i % 2) for i in range(120)]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, [None] * 16, 0),
           (904, rows[0][1], None), (905, rows[0][1][:4], 0), (906, [], 0)]
    found = {r.vec_id: r for r in embeddings.near_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    units = np.array([v for _, v, _ in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    label = np.array([k for _, _, k in rows])
    near = (units @ units.T >= 0.93) & (label[:, None] == label)
    group = _components(near)
    assert near.sum() > 200
    for i in range(120):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (near[i].sum() - 1, group[i], group[i] == i)
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept for i, _, _ in odd)

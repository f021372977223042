"""Token files, packing, sampled pieces and winnowing: exact round trips and brute force."""

import functools
import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from logweave.llm import packing, token_files, winnowing
from logweave.llm.pieces import PieceSampler, sample_pieces
from logweave.llm.tokens import TextEncoder

ODD = [None, "", "the end", "the end", "  two  spaces\n\n x", "ÉCOLE Straße 中文 😀 can't", "a" * 3000, "<|endoftext|> x"]


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@functools.cache
def _tokenizer(name):
    tokenizer = Tokenizer.from_file(_file(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def _ids(name, text, end):
    return np.array([*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, end], "<u4").tobytes()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_piecewise_encoding_equals_the_library(name):
    draw = random.Random(1)
    letters = [chr(c) for c in range(1, 0x250)] + list("  \n\t'strevmld'ABCabc123é中😀́İΣς") * 20
    with open(_file(name), encoding="utf-8") as definition:
        encoder = TextEncoder(definition.read())
    for _ in range(2000):
        text = "".join(draw.choices(letters, k=draw.randint(0, 15)))
        assert encoder.encode(text) == _ids(name, text, 0)[:-4]


@pytest.mark.parametrize("bits", [1, 8])
def test_planes_give_the_ids_back(bits):
    for n in (0, 1, 7, 65_536, 65_537):
        ids = np.random.default_rng(n).integers(0, 2 ** 32, n, np.uint64).astype("<u4").tobytes()
        assert token_files.restore_ids(n, bits, *token_files.shuffle_planes(ids, bits)) == ids


def test_token_files_hold_documents_in_order(spark, texts, scratch):
    rows = list(enumerate(ODD))[::-1]
    path = os.path.join(scratch, "ids")
    token_files.write_token_files(texts(rows), path, _file("word_bpe_49k.json"), end_id=1)
    start = 0
    for row, text in zip(token_files.read_token_files(spark, path).orderBy("doc_id").collect(), ODD, strict=True):
        assert (row.start, bytes(row.ids)) == (start, _ids("word_bpe_49k.json", text, 1))
        start += len(row.ids) // 4


def test_packed_pieces_are_the_documents_without_gaps(texts):
    pieces = packing.pack_documents(texts(enumerate(ODD * 20)), _file("byte_bpe_50k.json"), end_id=0).collect()
    documents, sequences = {}, {}
    for p in pieces:
        documents.setdefault(p.doc_id, []).append((p.start, bytes(p.ids)))
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for i, text in enumerate(ODD * 20):
        assert b"".join(ids for _, ids in sorted(documents[i])) == _ids("byte_bpe_50k.json", text, 0)
    for parts in sequences.values():
        ends = np.cumsum([0, *(length for _, length in sorted(parts))]).tolist()
        assert [offset for offset, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 1024 and len(parts) <= 128


def test_examples_keep_within_all_limits(spark):
    draw, limits = random.Random(2), packing.Limits(100, 4, 50)
    rows = [(i, draw.randint(0, 100), draw.randint(0, 50)) for i in range(300)]
    rows = [(i, max(t, loss), loss) for i, t, loss in rows]
    placed = packing.pack_examples(spark.createDataFrame(rows, "id int, tokens int, loss_tokens int"), limits).collect()
    assert sorted(r.id for r in placed) == list(range(300))
    sums = {}
    for r in placed:
        sums[r.sequence_id] = sums.get(r.sequence_id, 0) + np.array([rows[r.id][1], 1, rows[r.id][2]])
    assert all((total <= limits).all() for total in sums.values())
    with pytest.raises(ValueError):
        packing.fill_sequences(np.array([101]), np.array([0]), limits)


def test_samples_follow_the_weights_and_decode(texts):
    with open(_file("piece_bpe_32k.model"), "rb") as model:
        sampler = PieceSampler(model.read())
    drawn = sampler.encode(["then"] * 20_000, np.arange(20_000))
    shares = {ids: sum(tuple(d.tolist()) == ids for d in drawn) / 20_000 for ids in {tuple(d.tolist()) for d in drawn[:99]}}
    weight = {ids: np.exp(sum(sampler._weights[sampler._ids == i][0] for i in ids)) for ids in shares}
    assert len(shares) > 2
    for ids in shares:
        assert abs(shares[ids] - weight[ids] / sum(weight.values())) < 0.02
    found = [sample_pieces(texts(enumerate(ODD)), _file("piece_bpe_32k.model")).orderBy("doc_id").collect()
             for _ in range(2)]
    assert found[0] == found[1] and all(row.lossless for row in found[0])


def test_winnowing_keeps_the_rightmost_smallest_hash():
    draw = random.Random(0)
    for _ in range(200):
        text, gram, window = "".join(draw.choices("ab", k=draw.randint(1, 120))), draw.randint(1, 8), draw.randint(1, 12)
        top = [int(h) >> 32 for h in winnowing.gram_hashes(text, gram)]
        size = min(window, len(top))
        kept = {max(range(i, i + size), key=lambda j: (-top[j], j)) for i in range(len(top) - size + 1)}
        assert winnowing.winnow(text, gram, window).positions.tolist() == sorted(kept)


def test_neighbours_are_compared_in_id_order(texts):
    rows = list(enumerate(ODD * 3))
    found = winnowing.compare_neighbours(texts(rows[::-1])).orderBy("doc_id").collect()
    prints = {}
    for row, (i, text) in zip(found, rows, strict=True):
        text, following = text or "", rows[(i + 1) % len(rows)][1] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= row.near_edited <= 1 and (text != following or row.near_next == 1)
        assert prints.setdefault(text, row.fingerprint) == row.fingerprint
    assert winnowing.compare_neighbours(texts([])).count() == 0
    assert winnowing.compare_neighbours(texts([(1, "alone")])).first().near_next == 1

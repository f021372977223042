"""Sampled segmentation into SentencePiece pieces, and its lossless inverse.

All ways to cut a word into pieces form a lattice.  A forward pass sums the
weights of the paths to every character (filtering); a backward pass from the
word's end draws one piece after another in proportion to them (sampling).  So
each segmentation comes up as often as its weight says.  The draws depend on
the row's key and the place in the text only.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from logweave.llm.shared import share

_SPACE = "▁"
# A word with the spaces before it, or the spaces at a text's end.
_WORDS = re.compile(r" *[^ ]+| +")
_BASE = np.uint64(0x100000001B3)
_STEP = np.uint64(0x9E3779B97F4A7C15)
TEXTS_AT_ONCE = 1000
CHARACTERS_AT_ONCE = 4_000_000
# Longer words are cut, so that a text without spaces is no slower than others.
WORD_CHARACTERS = 256


def split_words(text: str) -> list[str]:
    """The words of a text, long ones in parts; no piece reaches from one into the next."""
    words = _WORDS.findall(" " + text) if text else []
    if max(map(len, words), default=0) <= WORD_CHARACTERS:
        return words
    return [word[i:i + WORD_CHARACTERS] for word in words for i in range(0, len(word), WORD_CHARACTERS)]


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def _groups(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indexes first[i] to first[i] + sizes[i] - 1, for all i in turn."""
    return np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class PieceSampler:
    """Samples segmentations with the pieces of one SentencePiece model."""

    def __init__(self, model: bytes, sharpness: float = 1.0) -> None:
        """``sharpness`` scales log weights: 0 makes all pieces alike, large values favour frequent ones."""
        self._definition = model, sharpness
        processor = SentencePieceProcessor(model_proto=model)
        size = processor.get_piece_size()
        self._bytes: list[bytes] = [b""] * size
        self._byte_ids = np.zeros(256, np.int64)
        prefixes: dict[str, tuple[int, float]] = {}
        scores = {}
        for i in range(size):
            piece = processor.id_to_piece(i)
            if processor.is_byte(i):
                value = int(piece[3:5], 16)
                self._bytes[i], self._byte_ids[value] = bytes([value]), i
            elif not (processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i)):
                text = piece.replace(_SPACE, " ")
                if " " in text.lstrip(" "):
                    raise ValueError(f"piece {i} reaches from one word into the next")
                self._bytes[i], scores[text] = text.encode(), (i, processor.get_score(i))
        # Merge scores are minus the rank of the merge; frequencies fall about as one over the rank.
        for text, (i, score) in scores.items():
            for end in range(1, len(text)):
                prefixes.setdefault(text[:end], (-1, 0.0))
            prefixes[text] = i, -sharpness * float(np.log(2 - min(score, 0.0)))
        codes = np.array([self._code(text) for text in prefixes], np.uint64)
        order = np.argsort(codes)
        self._codes = codes[order]
        if (self._codes[1:] == self._codes[:-1]).any():
            raise ValueError("two pieces have the same hash")
        self._ids = np.array([i for i, _ in prefixes.values()], np.int64)[order]
        self._weights = np.array([w for _, w in prefixes.values()])[order]
        self._rare = -sharpness * float(np.log(size))

    def __reduce__(self) -> tuple:
        return PieceSampler, self._definition

    @staticmethod
    def _code(text: str) -> int:
        code = 0
        for character in text:
            code = (code * int(_BASE) + ord(character) + 1) % 2 ** 64
        return code

    def _lattice(self, words: list[str]) -> tuple:
        """The edges of all words' lattices, sorted by the node they end at.

        Nodes lie before and after each character.  They are numbered by their
        distance from the word's start, so all words advance together.  Returns
        each word's last node, each node's first edge, and per edge its start,
        its piece id (-1 minus the character's code if that has no piece) and
        the chance, added up over the node's edges, that a path comes through it.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        by_length = np.argsort(-lengths, kind="stable")
        rank = np.empty(len(words), np.int64)
        rank[by_length] = np.arange(len(words))
        base = (np.cumsum(lengths) - lengths)[by_length]
        # Words longer than each distance; the first of them own the nodes there.
        longer = len(words) - np.searchsorted(np.sort(lengths), np.arange(lengths.max()), "right")
        offsets = np.concatenate([[0, len(words)], len(words) + np.cumsum(longer)])
        points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.uint64)
        depth = np.repeat(np.arange(len(longer)), longer)
        word = _groups(np.zeros(len(longer), np.int64), longer)
        place, left = base[word] + depth, lengths[by_length][word] - depth
        code, size = np.zeros(len(points), np.uint64), 0
        starts, ends, ids, weights = [], [], [], []
        while len(word):
            code = code * _BASE + points[place + size] + np.uint64(1)
            size += 1
            entry = np.minimum(np.searchsorted(self._codes, code), len(self._codes) - 1)
            known = self._codes[entry] == code
            piece = np.where(known, self._ids[entry], -1)
            if size == 1:  # a character without a piece of its own is spelled in bytes
                own = np.flatnonzero(piece < 0)
                starts.append(offsets[depth[own]] + word[own])
                ends.append(offsets[depth[own] + 1] + word[own])
                ids.append(-1 - points[place[own]].astype(np.int64))
                weights.append(np.full(len(own), self._rare))
            found = np.flatnonzero(piece >= 0)
            starts.append(offsets[depth[found]] + word[found])
            ends.append(offsets[depth[found] + size] + word[found])
            ids.append(piece[found])
            weights.append(self._weights[entry[found]])
            going = np.flatnonzero(known & (left > size))
            word, depth, place, left, code = (v[going] for v in (word, depth, place, left, code))
        end = np.concatenate(ends)
        order = np.argsort(end, kind="stable")  # a merge of a few sorted runs
        end = end[order]
        start, piece, weight = (np.concatenate(v)[order] for v in (starts, ids, weights))
        total, chance = np.zeros(offsets[-1]), np.empty(len(end))
        runs = np.flatnonzero(np.append(True, end[1:] != end[:-1]))
        sizes = np.diff(np.append(runs, len(end)))
        first_edge = np.concatenate([np.zeros(len(words), np.int64), runs])
        steps = (offsets[1:] - len(words)).tolist()
        for a, b in zip(steps[:-1], steps[1:]):
            edges, sums_at = slice(int(runs[a]), int(runs[b - 1] + sizes[b - 1])), runs[a:b] - runs[a]
            path = total[start[edges]] + weight[edges]
            top = np.maximum.reduceat(path, sums_at)
            path = np.exp(path - np.repeat(top, sizes[a:b]))
            sums = np.add.reduceat(path, sums_at)
            total[len(words) + a:len(words) + b] = top + np.log(sums)
            chance[edges] = path / np.repeat(sums, sizes[a:b])
        running = np.cumsum(chance)
        upto = running - np.repeat(running[runs] - chance[runs], sizes)
        upto[runs + sizes - 1] = 2.0  # rounding never leads past a node's last edge
        return offsets[lengths] + rank, first_edge, start, piece, upto

    def encode(self, texts: list[str], keys: np.ndarray) -> list[np.ndarray]:
        """One sampled segmentation per text, as piece ids; equal texts and keys give equal ids."""
        words = [split_words(text) for text in texts]
        per_text = np.fromiter(map(len, words), np.int64, len(words))
        distinct = list(dict.fromkeys(chain.from_iterable(words)))
        if not distinct:
            return [np.empty(0, np.int32) for _ in texts]
        last, first_edge, start, piece, upto = self._lattice(distinct)
        number = dict(zip(distinct, range(len(distinct))))
        word = np.fromiter(map(number.__getitem__, chain.from_iterable(words)), np.int64, per_text.sum())
        turn = _groups(np.zeros(len(per_text), np.int64), per_text).astype(np.uint64)
        seed = _mixed(np.repeat(keys.view(np.uint64), per_text) + turn * _STEP)
        at, active = last[word], np.arange(len(word))
        steps: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        written = np.zeros(len(word), np.int64)
        while len(active):
            seed = _mixed(seed + _STEP)
            draw = (seed >> np.uint64(11)).astype(np.float64) / 2.0 ** 53
            edge = first_edge[at]
            later = np.flatnonzero(upto[edge] <= draw)
            while len(later):
                edge[later] += 1
                later = later[upto[edge[later]] <= draw[later]]
            ids = piece[edge]
            spelled = np.flatnonzero(ids < 0)
            plain = np.flatnonzero(ids >= 0)
            steps.append((active[plain], written[active[plain]], ids[plain]))
            written[active[plain]] += 1
            for character in np.unique(ids[spelled]).tolist():
                own = active[spelled[ids[spelled] == character]]
                for value in reversed(chr(-1 - character).encode()):
                    steps.append((own, written[own], self._byte_ids[value]))
                    written[own] += 1
            at = start[edge]
            going = at >= len(distinct)  # the first nodes are the words' starts
            at, active, seed = at[going], active[going], seed[going]
        ends = np.cumsum(written)
        result = np.empty(int(ends[-1]), np.int32)
        for own, place, ids in steps:  # pieces were drawn from the last to the first
            result[ends[own] - 1 - place] = ids
        bounds = np.append(0, ends)[np.append(0, np.cumsum(per_text))]
        return [result[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]

    def decode(self, ids: np.ndarray) -> str:
        """The text of any segmentation."""
        return b"".join(map(self._bytes.__getitem__, ids.tolist()))[1:].decode()


def sample_pieces(docs: DataFrame, model_file: str, sharpness: float = 1.0, seed: int = 0,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Sample a segmentation of every text.

    Returns the id, ``piece_ids`` and ``lossless``, whether decoding them gives
    the text back.  The draws depend on ``seed`` and the row's id.  Null texts
    count as empty and have no pieces.
    """
    shared = share(docs.sparkSession, PieceSampler(Path(model_file).read_bytes(), sharpness))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = shared.value
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            keys = batch.column(2).to_numpy()
            sizes = np.cumsum([len(t) for t in texts])
            first = 0
            while first < len(texts):
                before = int(sizes[first - 1]) if first else 0
                end = int(np.searchsorted(sizes, before + CHARACTERS_AT_ONCE, "right"))
                end = min(max(end, first + 1), first + TEXTS_AT_ONCE)
                found = sampler.encode(texts[first:end], keys[first:end])
                same = [sampler.decode(ids) == text for ids, text in zip(found, texts[first:end])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array(found, pa.list_(pa.int32())), pa.array(same)],
                    ["id", "piece_ids", "lossless"])
                first = end

    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                         F.xxhash64(id_column, F.lit(seed)).alias("key"))
    kind = source.schema["id"].dataType.simpleString()
    return (source.mapInArrow(sample, f"id {kind}, piece_ids array<int>, lossless boolean")
            .withColumnRenamed("id", id_column))


def document_pieces(spark, tables_dir: str) -> DataFrame:
    """A sampled segmentation of every text of ``documents``."""
    return sample_pieces(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                         os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))

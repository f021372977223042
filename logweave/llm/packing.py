"""Packing of token sequences as vector bin packing.

A training sequence has room for so many tokens, so many segments and so many
tokens that bear loss.  The next item is always the one whose demands, as a
vector, have the largest dot product with the room that is left: large items
first, then those that use what the sequence still has plenty of.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.tokens import share_encoder

BLOCK_ITEMS = 2048


class Limits(NamedTuple):
    """What one sequence can hold."""

    tokens: int = 1024
    segments: int = 128
    loss_tokens: int = 1024


def fill_sequences(tokens: np.ndarray, loss_tokens: np.ndarray, limits: Limits,
                   cut: bool = False) -> list[list[tuple[int, int, int]]]:
    """Place every item; returns per sequence its pieces (item, start, length) in order.

    Without ``cut``, items stay whole and must fit an empty sequence.  With it,
    an item is cut where a sequence has room but nothing whole fits; all of its
    tokens must bear loss.  The last sequence may have room left.
    """
    capacity = np.array(limits, np.float64)
    size = np.column_stack([tokens, np.ones(len(tokens)), loss_tokens]).astype(np.float64)
    if not cut and len(size) and (size > capacity).any():
        raise ValueError("an item is larger than an empty sequence")
    if cut and not np.array_equal(tokens, loss_tokens):
        raise ValueError("only items whose tokens all bear loss can be cut")
    start = np.zeros(len(size), np.int64)
    waiting, sequences, pieces, room = np.arange(len(size)), [], [], capacity.copy()
    while len(waiting):
        wanted = size[waiting]
        fits = (wanted <= room).all(axis=1)
        if fits.any():
            gain = np.where(fits, wanted @ (room / capacity ** 2), -1.0)
            at = int(gain.argmax())
            item = int(waiting[at])
            length = int(size[item, 0])
            waiting = np.delete(waiting, at)
        elif cut and room.min() >= 1:
            item = int(waiting[int(wanted[:, 0].argmax())])
            length = int(min(room[0], room[2]))
            size[item] -= (length, 0, length)
        else:
            sequences.append(pieces)
            pieces, room = [], capacity.copy()
            continue
        pieces.append((item, int(start[item]), length))
        start[item] += length
        room -= (length, 1, length if cut else size[item, 2])
    if pieces:
        sequences.append(pieces)
    return sequences


def _sequence_base() -> int:
    """The first sequence number of this task; tasks have 2**40 numbers each."""
    return TaskContext.get().partitionId() << 40


def pack_examples(examples: DataFrame, limits: Limits = Limits(), id_column: str = "id",
                  tokens_column: str = "tokens", loss_column: str = "loss_tokens") -> DataFrame:
    """Place whole instruction examples; returns id, sequence_id and offset per example.

    Examples are packed in blocks as they lie in their partitions, without a
    shuffle.  Null counts are zero; an example above a limit stops the job.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = _sequence_base()
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK_ITEMS):
                ids, tokens, loss = batch.slice(first, BLOCK_ITEMS).columns
                places = []
                for sequence in fill_sequences(tokens.to_numpy(), loss.to_numpy(), limits):
                    ends = np.cumsum([0, *(length for _, _, length in sequence)]).tolist()
                    places += [(item, number, offset) for (item, _, _), offset in zip(sequence, ends)]
                    number += 1
                order, sequence_ids, offsets = (list(c) for c in zip(*places)) if places else ([], [], [])
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(order, pa.int64())), pa.array(sequence_ids, pa.int64()),
                     pa.array(offsets, pa.int64())], ["id", "sequence_id", "offset"])

    counts = [F.coalesce(F.col(c).cast("long"), F.lit(0)).alias(c) for c in (tokens_column, loss_column)]
    rows = examples.select(F.col(id_column).alias("id"), *counts)
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(pack, f"id {kind}, sequence_id long, offset long").withColumnRenamed("id", id_column)


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, limits: Limits = Limits(),
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode texts, end each with ``end_id`` and pack all ids into sequences.

    Returns a row per piece: the document's id, ``start`` (ids of the document
    before the piece), ``length``, ``ids`` (little-endian unsigned 32-bit
    integers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    Whole sequences are cut off long documents first; the rests are packed and
    cut only where nothing whole fits.  At most one sequence per task has room
    left, unless documents are so short that the segment limit ends it.  Null
    texts count as empty.  Every task packs its own rows, so nothing is
    shuffled, and a task that is run again repeats its result.
    """
    shared = share_encoder(docs.sparkSession, tokenizer_file)
    end = np.array([end_id], "<u4").tobytes()
    whole = min(limits.tokens, limits.loss_tokens)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = shared.value, _sequence_base()
        rests: list[tuple] = []
        found: list[tuple] = []

        def place_rests(last: bool) -> None:
            nonlocal number, rests
            lengths = np.array([len(ids) // 4 for _, _, ids, _ in rests], np.int64)
            sequences = fill_sequences(lengths, lengths, limits, cut=True)
            # The last sequence waits for more rests.
            waiting = [] if last or not sequences else sequences.pop()
            for sequence in sequences:
                offset = 0
                for item, start, length in sequence:
                    doc_id, before, ids, total = rests[item]
                    found.append((doc_id, before + start, length, ids[4 * start:4 * (start + length)],
                                  total, number, offset))
                    offset += length
                number += 1
            rests = [(rests[item][0], rests[item][1] + start, rests[item][2][4 * start:4 * (start + length)],
                      rests[item][3]) for item, start, length in waiting]

        def rows() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_pylist(
                [dict(zip(schema.names, row)) for row in found], schema=schema)
            found.clear()
            return batch

        for batch in batches:
            schema = pa.schema([("id", batch.schema.field(0).type), *fields])
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = encoder.encode(text or "") + end
                total = len(ids) // 4
                for start in range(0, total - whole + 1, whole):
                    found.append((doc_id, start, whole, ids[4 * start:4 * (start + whole)], total, number, 0))
                    number += 1
                if total % whole:
                    start = total - total % whole
                    rests.append((doc_id, start, ids[4 * start:], total))
                if len(rests) >= BLOCK_ITEMS:
                    place_rests(last=False)
                if len(found) >= BLOCK_ITEMS:
                    yield rows()
        if rests:
            place_rests(last=True)
        if found:
            yield rows()

    fields = [("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
              ("sequence_id", pa.int64()), ("offset", pa.int64())]
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(pack, f"id {kind}, start long, length long, ids binary, doc_tokens long, "
                                   "sequence_id long, offset long").withColumnRenamed("id", id_column)


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Documents packed into sequences of 1024 ids, each piece's ids given by their crc32."""
    packed = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=0)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def document_packing(spark, tables_dir: str) -> DataFrame:
    """The pieces of all ``documents`` and their places in training sequences."""
    return packed_pieces(spark.read.parquet(f"{tables_dir}/documents.parquet"))

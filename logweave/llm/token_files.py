"""Token-id files: byte or bit planes of fixed-size chunks, each compressed by itself.

The ids of a corpus lie in ascending document order.  Ids are cut into chunks
of fixed size; a chunk's values are transposed, so that all lowest bytes (or
bits) lie together, then all second ones, and so on, and every plane is
compressed with zstandard.  High planes are almost empty and cost nothing.

A table row is a segment: whole documents of one block of ids, the chunks' planes
one after another, and the chunk index, which gives each plane's size, so a
reader can go to any chunk.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.llm.order import with_block
from logweave.llm.tokens import share_encoder
from logweave.session import scratch_path

CHUNK_IDS = 65_536
SEGMENT_IDS = 1_000_000
SEGMENT = ("block int, first long, n_ids long, doc_ids array<long>, doc_lengths array<long>, "
           "plane_bits int, plane_sizes array<int>, planes binary")


def shuffle_planes(ids: bytes, plane_bits: int = 8) -> tuple[list[int], bytes]:
    """Compress little-endian 32-bit ids; returns the size of each plane, and the planes."""
    if plane_bits not in (1, 8):
        raise ValueError("plane_bits must be 1 or 8")
    compress = zstandard.ZstdCompressor(level=1).compress
    planes = []
    for start in range(0, len(ids), 4 * CHUNK_IDS):
        rows = np.frombuffer(ids[start:start + 4 * CHUNK_IDS], np.uint8).reshape(-1, 4)
        if plane_bits == 1:
            rows = np.unpackbits(rows, axis=1, bitorder="little")
            rows = np.packbits(rows, axis=0, bitorder="little")
        planes += [compress(plane.tobytes()) for plane in rows.T]
    return [len(plane) for plane in planes], b"".join(planes)


def restore_ids(n_ids: int, plane_bits: int, sizes: list[int], planes: bytes) -> bytes:
    """The ids that ``shuffle_planes`` took."""
    decompress = zstandard.ZstdDecompressor().decompress
    per_chunk, ends = 32 // plane_bits, np.cumsum([0, *sizes]).tolist()
    chunks = []
    for chunk in range(len(sizes) // per_chunk):
        size = min(CHUNK_IDS, n_ids - chunk * CHUNK_IDS)
        own = range(chunk * per_chunk, (chunk + 1) * per_chunk)
        rows = np.stack([np.frombuffer(decompress(planes[ends[i]:ends[i + 1]]), np.uint8) for i in own], axis=1)
        if plane_bits == 1:
            rows = np.packbits(np.unpackbits(rows, axis=0, count=size, bitorder="little"), axis=1, bitorder="little")
        chunks.append(np.ascontiguousarray(rows).tobytes())
    return b"".join(chunks)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, plane_bits: int = 8,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every text and write the ids to a new folder, in ascending order of integer ids.

    ``end_id`` follows each document.  Null texts count as empty.  Rows with a
    null id come first; rows that share an id are ordered by their text.
    """
    shared = share_encoder(docs.sparkSession, tokenizer_file)
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value
        block, first, doc_ids, parts, waiting = None, 0, [], [], 0

        def segment() -> pa.RecordBatch:
            ids = b"".join(parts)
            sizes, planes = shuffle_planes(ids, plane_bits)
            row = {"block": block, "first": first, "n_ids": len(ids) // 4, "doc_ids": list(doc_ids),
                   "doc_lengths": [len(part) // 4 for part in parts], "plane_bits": plane_bits,
                   "plane_sizes": sizes, "planes": planes}
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in batches:
            for own, doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                if doc_ids and (own != block or waiting >= SEGMENT_IDS):
                    yield segment()
                    first, doc_ids, parts, waiting = first + waiting, [], [], 0
                if own != block:
                    block, first = own, 0
                doc_ids.append(doc_id)
                parts.append(encoder.encode(text or "") + end)
                waiting += len(parts[-1]) // 4
        if doc_ids:
            yield segment()

    schema = pa.schema([("block", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int64()),
                        ("doc_ids", pa.list_(pa.int64())), ("doc_lengths", pa.list_(pa.int64())),
                        ("plane_bits", pa.int32()), ("plane_sizes", pa.list_(pa.int32())), ("planes", pa.binary())])
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    (with_block(rows, "id").repartition("block").sortWithinPartitions("block", "id", "text")
     .select("block", "id", "text").mapInArrow(encode, SEGMENT)
     .write.option("compression", "uncompressed").parquet(path))


def read_token_files(spark: SparkSession, path: str, id_column: str = "doc_id") -> DataFrame:
    """The documents of such a folder: id, ``start`` and ``ids``.

    ``start`` is the number of ids of all documents before; ``ids`` holds
    little-endian unsigned 32-bit integers.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = restore_ids(row["n_ids"], row["plane_bits"], row["plane_sizes"], row["planes"])
                ends = np.cumsum([0, *row["doc_lengths"]])
                cut = [ids[4 * i:4 * j] for i, j in zip(ends[:-1].tolist(), ends[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(ends[:-1] + row["first"] + row["before"]),
                     pa.array(cut, pa.binary())], ["id", "start", "ids"])

    segments = spark.read.schema(SEGMENT).parquet(path)
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # One row per block, so the running total is over few rows however large the corpus.
    blocks = (segments.groupBy("block").agg(F.sum("n_ids").alias("total"))
              .select("block", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before")))
    return (segments.join(F.broadcast(blocks), "block").mapInArrow(decode, "id long, start long, ids binary")
            .withColumnRenamed("id", id_column))


def document_token_files(spark, tables_dir: str) -> DataFrame:
    """Write the ids of all ``documents`` as token files and describe them as read back."""
    path = scratch_path(spark, "token-files")
    write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), path,
                      os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))

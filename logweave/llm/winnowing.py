"""Document fingerprints by winnowing.

Every run of ``gram`` characters has a rolling hash.  From every window of
``window`` consecutive hashes the smallest is kept, the rightmost one if
several are equal, with its position.  Two texts that share a passage of
``window + gram - 1`` characters are sure to share a kept hash, and no shared
passage shorter than ``gram`` is ever reported.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.order import with_block

# An odd multiplier has an inverse modulo 2**64, which makes prefix sums roll.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2 ** 64)


class Marks(NamedTuple):
    """Kept hashes and the characters at which they start, in order of position."""

    hashes: np.ndarray
    positions: np.ndarray


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def gram_hashes(text: str, gram: int) -> np.ndarray:
    """A 64-bit hash of every run of ``gram`` characters; of a shorter text, one of all of it."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    if not len(points):
        return points
    gram = min(gram, len(points))
    # sum(c[j] * base**-j) up to i; differences times base**i do not depend on the position.
    sums = np.zeros(len(points) + 1, np.uint64)
    np.cumsum((points + np.uint64(1)) * _powers(_INVERSE, len(points)), out=sums[1:])
    hashes = (sums[gram:] - sums[:-gram]) * _powers(_BASE, len(points) - gram + 1)
    # Mix, so that the smallest hash is an arbitrary one.
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    return hashes


def winnow(text: str, gram: int = 20, window: int = 30) -> Marks:
    """The kept hashes of a whole text.  An empty text has none."""
    hashes = gram_hashes(text, gram)
    if not len(hashes):
        return Marks(hashes, np.empty(0, np.int64))
    # The upper half compares hashes; the lower half makes the rightmost of equal ones the smallest.
    last = np.uint64(2 ** 32 - 1)
    keys = (hashes & ~last) | (last - np.arange(len(hashes), dtype=np.uint64))
    span, window = 1, min(window, len(keys))
    while span < window:
        step = min(span, window - span)
        keys = np.minimum(keys[:-step], keys[step:])
        span += step
    positions = (last - (keys & last)).astype(np.int64)
    positions = positions[np.append(True, positions[1:] != positions[:-1])]
    return Marks(hashes[positions], positions)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of distinct hashes that two fingerprints have in common; 1 for two empty ones."""
    a, b = np.unique(a), np.unique(b)
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both) if len(a) + len(b) else 1.0


def digest(marks: Marks) -> str:
    """A fingerprint as 32 hex digits."""
    return hashlib.blake2b(marks.hashes.tobytes() + marks.positions.tobytes(), digest_size=16).hexdigest()


def fingerprints(text: Column, gram: int = 20, window: int = 30) -> Column:
    """The winnowed marks of a text column: struct of hashes and positions.  Null counts as empty."""
    @F.arrow_udf("hashes array<long>, positions array<long>")
    def of_texts(texts: pa.Array) -> pa.Array:
        marks = [winnow(t or "", gram, window) for t in texts.to_pylist()]
        kind = pa.list_(pa.int64())
        return pa.StructArray.from_arrays([pa.array([m.hashes.view(np.int64) for m in marks], kind),
                                           pa.array([m.positions for m in marks], kind)], ["hashes", "positions"])

    return of_texts(text)


def compare_with_edit(text: str, following: str, gram: int = 20, window: int = 30) -> dict:
    """Fingerprint a text, and the same text with its second half taken from the start of another."""
    half = len(text) // 2
    edited = text[:len(text) - half] + following[:half]
    own, changed, other = (winnow(t, gram, window) for t in (text, edited, following))
    return {"n_chars": len(text), "edited_sha256": hashlib.sha256(edited.encode()).hexdigest(),
            "fingerprint": digest(own), "edited_fingerprint": digest(changed),
            "near_edited": likeness(own.hashes, changed.hashes), "near_next": likeness(own.hashes, other.hashes),
            "n_marks": len(own.hashes)}


def compare_neighbours(docs: DataFrame, gram: int = 20, window: int = 30, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """Fingerprint every text, its edit with the next text, and the next text.

    The next text is the one with the next larger id; after the last comes the
    first.  Rows with a null id come first, rows that share an id are ordered
    by text.  Null texts count as empty.  Each block of ids is one task's work,
    and receives besides its own rows the first row of the block after it.
    """
    rows = with_block(docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text")), "id")
    # One row per block: the first id, to be sent to the block before as well.
    firsts = [(row["block"], row["first"]) for row in
              rows.groupBy("block").agg(F.min("id").alias("first")).orderBy("block").collect()]
    before = {block: firsts[i - 1][0] for i, (block, _) in enumerate(firsts)}
    kind = rows.schema["id"].dataType.simpleString()
    ahead = docs.sparkSession.createDataFrame(
        [(block, first, before[block]) for block, first in firsts], f"block int, first {kind}, to int")
    border = (rows.join(F.broadcast(ahead.withColumnRenamed("block", "own")),
                        (F.col("block") == F.col("own")) & F.col("id").eqNullSafe(F.col("first")))
              .groupBy("to").agg(F.min("text").alias("text"))
              .select(F.col("to").alias("block"), F.lit(None).cast(kind).alias("id"), "text", F.lit(True).alias("border")))
    dealt = (rows.select("block", "id", "text", F.lit(False).alias("border")).unionByName(border)
             .repartition("block").sortWithinPartitions("block", "border", "id", "text"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            ids, found = [], []
            for doc_id, text, is_border in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if waiting:
                    ids.append(waiting[0])
                    found.append(compare_with_edit(waiting[1], text, gram, window))
                waiting = None if is_border else (doc_id, text)
            table = pa.RecordBatch.from_pylist(found, schema=schema)
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch.schema.field(0).type), *table.columns],
                                             ["id", *schema.names])

    schema = pa.schema([("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
                        ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()),
                        ("near_next", pa.float64()), ("n_marks", pa.int64())])
    return (dealt.select("id", "text", "border")
            .mapInArrow(compare, f"id {kind}, n_chars long, edited_sha256 string, fingerprint string, "
                                 "edited_fingerprint string, near_edited double, near_next double, n_marks long")
            .withColumnRenamed("id", id_column))


def document_fingerprints(spark, tables_dir: str) -> DataFrame:
    """Fingerprints of all ``documents``, compared with an edited copy and with the next document."""
    return compare_neighbours(spark.read.parquet(f"{tables_dir}/documents.parquet"))

"""Near duplicates by SimHash: 64-bit fingerprints linked at a few differing bits.

A text's words are cut into shingles, each shingle is hashed, and a bit of the
fingerprint is set where more than half of the hashes have it.  Fingerprints
within ``max_bits`` of each other agree on at least two of ``max_bits + 2``
slices, so pairs of slices are the buckets to search.  Inside a bucket,
fingerprints lie as 64 vertical bit planes; one pass over the planes updates the
distances of 64 pairs at a time in carry-save counters, and abandons such a block
once all of them exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.blocks import deal_blocks, runs, spanning_links
from logweave.llm.components import connected_components
from logweave.llm.shared import stored

BITS = 64
# Bits after which most blocks of strangers are beyond a small radius.
FIRST_LOOK = 24


def text_fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of one UTF-8 text, unsigned.  A text without words gives zero."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(lengths)
    size = min(shingle_words, len(words))
    last = (ends[size - 1:] - 1).tolist()
    first = (ends - lengths)[:len(last)].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[i:j], 42) for i, j in zip(first, last)), "<u8", len(last))
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 8192):
        part = hashes[start:start + 8192]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """SimHash of a text column as a long holding the 64 bits.

    A-Z are lower-cased and words are separated by ASCII white space.  A text
    of fewer words than a shingle is one shingle.  Null counts as empty, and
    a text without words has fingerprint zero.
    """
    @F.arrow_udf("long")
    def of_texts(texts: pa.Array) -> pa.Array:
        found = [text_fingerprint(t or b"", shingle_words) for t in texts.cast(pa.binary()).to_pylist()]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return of_texts(text)


def within_radius(values: np.ndarray, max_bits: int) -> np.ndarray:
    """Which fingerprints of a block differ in at most ``max_bits`` bits, as a bit matrix.

    Row i holds the fingerprints near i, one bit each in 64-bit words.
    """
    lanes = -(-len(values) // BITS)
    padded = np.zeros(lanes * BITS, np.uint64)
    padded[:len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)
    masks = bits[:len(values)].astype(np.uint64) * np.uint64(2 ** BITS - 1)
    near = np.zeros((len(values), lanes), np.uint64)
    slots = np.arange(lanes * BITS) < len(values)
    real = np.packbits(slots, bitorder="little").view(np.uint64)
    width = (max_bits + 1).bit_length()
    # A counter starts so high that it overflows exactly when a distance passes the radius.
    offset = 2 ** width - 1 - max_bits
    step = max(1, 2 ** 18 // max(lanes, 1))
    for start in range(0, len(values), step):
        query = masks[start:start + step]
        shape = (len(query), lanes)
        counters = [np.full(shape, 2 ** BITS - 1 if offset >> k & 1 else 0, np.uint64) for k in range(width)]
        far = np.broadcast_to(~real, shape).copy()
        for bit in range(FIRST_LOOK):
            _count(counters, planes[bit] ^ query[:, bit:bit + 1], far)
        # From here on only blocks with a pair inside the radius go on.
        row, lane = np.nonzero(~far)
        counters, far = [counter[row, lane] for counter in counters], far[row, lane]
        for bit in range(FIRST_LOOK, BITS):
            _count(counters, planes[bit][lane] ^ query[row, bit], far)
            if bit % 8 == 7:
                open_ = np.flatnonzero(~far)
                row, lane, far = row[open_], lane[open_], far[open_]
                counters = [counter[open_] for counter in counters]
        near[start + row, lane] = ~far
    return near


def _count(counters: list[np.ndarray], carry: np.ndarray, far: np.ndarray) -> None:
    """Add one bit to each of 64 distances per word; ``far`` collects the overflows."""
    for counter in counters:
        both = counter & carry
        counter ^= carry
        carry = both
    far |= carry


def _signed(bits: int) -> int:
    return bits - 2 ** BITS if bits >> BITS - 1 else bits


def near_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (a, b) that join all fingerprints within ``max_bits`` of each other.

    ``prints`` has one distinct non-null long column ``print``.  Inside a
    block only a spanning forest is returned, so the links give the components
    of all near pairs without listing the pairs.
    """
    ends = [BITS * k // (max_bits + 2) for k in range(max_bits + 3)]
    masks = [2 ** high - 2 ** low for low, high in zip(ends, ends[1:])]
    pairs = [F.xxhash64(F.col("print").bitwiseAND(F.lit(_signed(a | b))), F.lit(i))
             for i, (a, b) in enumerate(combinations(masks, 2))]
    entries = prints.select("print", F.explode(F.array(*pairs)).alias("bucket"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, values in whole_cells(batches):
            for start, end in runs(keys, 256):
                block = np.unique(values[start:end])
                rows, roots = spanning_links(within_radius(block, max_bits))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block[rows].view(np.int64)), pa.array(block[roots].view(np.int64))], ["a", "b"])

    return (deal_blocks(entries, "print")
            .select(F.xxhash64("bucket", "cell").alias("cell"), "print")
            .mapInArrow(compare, "a long, b long"))


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Batches of (cell, print) rows cut so that no cell is split between two."""
    keys, values = np.empty(0, np.int64), np.empty(0, np.uint64)
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.concatenate([keys, batch.column(0).to_numpy()])
        values = np.concatenate([values, batch.column(1).to_numpy().view(np.uint64)])
        cut = len(keys) - int(np.argmax(keys[::-1] != keys[-1])) if keys[0] != keys[-1] else 0
        if cut:
            yield keys[:cut], values[:cut]
            keys, values = keys[cut:], values[cut:]
    if len(keys):
        yield keys, values


def _groups(marked: DataFrame, max_bits: int) -> DataFrame:
    """Every distinct ``print`` of a stored table with its smallest id, ``first``, and its group's ``component``."""
    prints = stored(marked.groupBy("print").agg(F.min("id").alias("first")), "distinct-prints")
    groups = connected_components(near_links(prints.select("print"), max_bits))
    return stored(prints.join(groups.withColumnRenamed("node", "print"), "print", "left")
                  .select("print", "first", F.coalesce("component", "print").alias("component")), "groups")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The near-duplicate group of every document.

    Returns one row per input row: the id, ``fingerprint`` as 16 hex digits and
    ``component_id``, the smallest id that links of at most ``max_bits``
    differing bits reach.  Null texts count as empty; all texts without words
    share fingerprint zero.  Rows with a null id get the smallest id of their
    group, or null if it has none.  Other columns are ignored.
    """
    marked = stored(docs.select(F.col(id_column).alias("id"),
                                fingerprint(F.col(text_column), shingle_words).alias("print")), "prints")
    named = _groups(marked, max_bits)
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return (marked.join(named.join(smallest, "component").select("print", "component_id"), "print")
            .select(F.col("id").alias(id_column), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
                    "component_id"))


def keep_one_per_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents without their near duplicates: one row with the smallest id of each group stays.

    Different texts that share an id are judged each by itself.  Rows with a
    null id cannot be named in a group and stay.  Null and empty texts are near
    duplicates of each other.  All columns are returned.
    """
    marked = stored(docs.select(F.col(id_column).alias("id"), F.struct("*").alias("row"),
                                fingerprint(F.col(text_column), shingle_words).alias("print")), "prints")
    first = F.min(F.struct(F.col("first").alias("id"), "print")).alias("kept")
    kept = _groups(marked, max_bits).where("first is not null").groupBy("component").agg(first).select("kept.*")
    return (marked.join(kept, ["id", "print"], "left_semi").dropDuplicates(["id", "print"]).select("row.*")
            .unionByName(marked.where("id is null").select("row.*")))


def documents_near_duplicates(spark, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))

"""All-against-all comparison inside buckets, dealt out in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 4096


def deal_blocks(entries: DataFrame, item: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Partition entries so that any two items of one bucket meet in some cell.

    ``entries`` has a column ``bucket``; ``item`` identifies a row within its
    bucket.  A bucket of up to ``block_rows`` rows is one cell.  A larger one is
    split into k blocks by a hash of the item, and every pair of blocks is a
    cell, so no task ever holds a whole hot bucket.  The result has the columns
    of ``entries`` plus ``cell`` (a pair of block numbers) and ``part`` (the
    row's own block), and each partition is sorted by bucket and cell.
    """
    large = (entries.groupBy("bucket").count()
             .where(F.col("count") > block_rows)
             .select("bucket", F.ceil(F.col("count") / block_rows).cast("int").alias("blocks")))
    own = F.when(F.col("blocks").isNull(), 0).otherwise(
        F.pmod(F.xxhash64(item, F.lit("block")), F.col("blocks"))).cast("int")
    cells = F.when(F.col("blocks").isNull(), F.array(F.struct(F.lit(0).alias("i"), F.lit(0).alias("j")))) \
        .otherwise(F.transform(
            F.sequence(F.lit(0), F.col("blocks") - 1),
            lambda other: F.struct(F.least("part", other).alias("i"), F.greatest("part", other).alias("j"))))
    return (entries.join(large, "bucket", "left").withColumn("part", own)
            .withColumn("cell", F.explode(cells)).drop("blocks")
            .repartition("bucket", "cell").sortWithinPartitions("bucket", "cell"))


def runs(keys: np.ndarray, least_rows: int) -> Iterator[tuple[int, int]]:
    """Cut sorted keys into slices of whole runs of equal keys.

    Short runs are put together until a slice has ``least_rows`` rows, since
    comparing a few strangers costs less than another call.
    """
    ends = np.append(np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys))
    start = 0
    for end in ends.tolist():
        if end - start >= least_rows or end == len(keys):
            yield start, end
            start = end


def pack_links(linked: np.ndarray) -> np.ndarray:
    """A boolean matrix of links as rows of 64-bit words, bit i of a row in word i // 64."""
    bits = np.packbits(linked, axis=1, bitorder="little")
    wide = np.zeros((len(linked), -(-bits.shape[1] // 8) * 8), np.uint8)
    wide[:, :bits.shape[1]] = bits
    return wide.view(np.uint64)


def spanning_links(links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of a symmetric bit matrix: each linked row with the first of its component.

    Rows grow a component by OR-ing the link sets of its members, so a dense
    block of n near copies yields n - 1 links, never n * n.
    """
    open_rows = np.bitwise_count(links).sum(axis=1) > 1
    rows, roots = [], []
    for first in np.flatnonzero(open_rows).tolist():
        if not open_rows[first]:
            continue
        reach, members = links[first], np.empty(0, np.int64)
        while True:
            found = np.flatnonzero(np.unpackbits(reach.view(np.uint8), bitorder="little"))
            if len(found) == len(members):
                break
            members = found
            reach = np.bitwise_or.reduce(links[members], axis=0)
        open_rows[members] = False
        members = members[members != first]
        rows.append(members)
        roots.append(np.full(len(members), first))
    if not rows:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate(rows), np.concatenate(roots)

"""Near duplicates among embeddings: lattice hashing proposes pairs, the cosine decides."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.blocks import deal_blocks, pack_links, runs, spanning_links
from logweave.llm.components import connected_components
from logweave.llm.lattice import LatticeTables
from logweave.llm.shared import stored

# Two vectors at cosine 0.93 share a cell with probability 0.998, at 0.95 with more than 0.9999.
TABLES, PROBES, CELL = 6, 3, 0.5
# A cell of two blocks then needs 32 MB for its cosines.
BLOCK_ROWS = 1024


def lattice_codes(vector: Column) -> Column:
    """The codes of the lattice cells that a vector enters; null if it has no direction.

    Null and zero vectors, and those with null or non-finite components, have none.
    """
    @F.arrow_udf("array<long>")
    def of_vectors(vectors: pa.Array) -> pa.Array:
        rows = [None if v is None or None in v else np.array(v, np.float64) for v in vectors.to_pylist()]
        by_length: dict[int, list[int]] = {}
        for i, row in enumerate(rows):
            if row is not None and row.any() and np.isfinite(row).all():
                by_length.setdefault(len(row), []).append(i)
        codes: list = [None] * len(rows)
        for length, own in by_length.items():
            found = LatticeTables(length, TABLES, PROBES, CELL).codes(_directions(np.stack([rows[i] for i in own])))
            for i, code in zip(own, found):
                codes[i] = code
        return pa.array(codes, pa.list_(pa.int64()))

    return of_vectors(vector)


def _directions(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors; scaling by the largest component first keeps tiny and huge ones exact."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _met_before(codes: np.ndarray, a: np.ndarray, b: np.ndarray, code: int) -> np.ndarray:
    """Which pairs of rows also share a cell with a smaller code."""
    found = np.zeros(len(a), bool)
    for start in range(0, len(a), 50_000):
        x, y = (codes[rows[start:start + 50_000]].reshape(-1, TABLES, PROBES) for rows in (a, b))
        same = (x[:, :, :, None] == y[:, :, None, :]) & (x < code)[:, :, :, None]
        found[start:start + 50_000] = same.any(axis=(1, 2, 3))
    return found


def near_vectors(vectors: DataFrame, least_cosine: float = 0.93, id_column: str = "vec_id",
                 vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """Link vectors of one label whose cosine is at least ``least_cosine``.

    Returns per row the id, ``n_links`` (other rows linked to it),
    ``component_id`` (the smallest id that links reach, its own included) and
    ``kept`` (whether that is its own id).  Rows with a null label, and vectors
    that are null, zero or have null or non-finite components, link with
    nothing, as do vectors of different lengths.  A row with a null id takes
    part; its ``kept`` is false.
    """
    rows = stored(vectors.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"),
                                 F.col(label_column).alias("label"), F.col(vector_column).alias("vector")), "vectors")
    coded = rows.where("label is not null").withColumn("codes", lattice_codes(F.col("vector")))
    buckets = F.transform("codes", lambda code: F.xxhash64(code, "label", F.size("vector")))
    entries = (coded.where("codes is not null").select("row", "vector", buckets.alias("codes"))
               .withColumn("bucket", F.explode("codes")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in whole_buckets(batches):
            vectors, codes = (np.array(cell[name].combine_chunks().flatten()).reshape(len(cell), -1)
                              for name in ("vector", "codes"))
            ids, part, code = cell["row"].to_numpy(), cell["part"].to_numpy(), cell["bucket"][0].as_py()
            units = _directions(vectors.astype(np.float64))
            linked = units @ units.T >= least_cosine
            np.fill_diagonal(linked, True)
            a, b = np.nonzero(np.triu(linked, 1))
            # A pair counts once: in its first common cell, and there where its two blocks meet.
            across = cell["i"][0].as_py() != cell["j"][0].as_py()
            first = ~_met_before(codes, a, b, code) & ((part[a] != part[b]) | (not across))
            links = np.bincount(np.concatenate([a[first], b[first]]), minlength=len(ids))
            some = np.flatnonzero(links)
            members, roots = spanning_links(pack_links(linked))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([ids[some], ids[members]])),
                 pa.concat_arrays([pa.nulls(len(some), pa.int64()), pa.array(ids[roots])]),
                 pa.array(np.concatenate([links[some], np.zeros(len(members), np.int64)]))], ["a", "b", "n"])

    dealt = deal_blocks(entries, "row", BLOCK_ROWS).select(
        F.xxhash64("bucket", "cell").alias("key"), "cell.i", "cell.j", "part", "bucket", "row", "vector", "codes")
    found = stored(dealt.mapInArrow(compare, "a long, b long, n long"), "vector-links")
    counts = found.where("b is null").groupBy("a").agg(F.sum("n").alias("n_links"))
    groups = connected_components(found.where("b is not null").select("a", "b"))
    named = (rows.select("row", "id").join(groups.withColumnRenamed("node", "row"), "row", "left")
             .join(counts.withColumnRenamed("a", "row"), "row", "left")
             .select("row", "id", F.coalesce("component", "row").alias("component"),
                     F.coalesce("n_links", F.lit(0)).alias("n_links")))
    smallest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    return (named.join(smallest, "component")
            .select(F.col("id").alias(id_column), "n_links", "component_id",
                    F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept")))


def whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches sorted by ``key`` as a table per key with several rows."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column("key").to_numpy()
        for start, end in runs(keys, 1) if len(keys) else ():
            piece = batch.slice(start, end - start)
            if waiting and waiting[-1].column("key")[0] != piece.column("key")[0]:
                yield from _several(waiting)
                waiting = []
            waiting.append(piece)
    yield from _several(waiting)


def _several(pieces: list[pa.RecordBatch]) -> Iterator[pa.Table]:
    if sum(piece.num_rows for piece in pieces) > 1:
        yield pa.Table.from_batches(pieces)


def embedding_near_duplicates(spark, tables_dir: str) -> DataFrame:
    """Near duplicates among all rows of ``embeddings``."""
    return near_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))

"""A stated query set against all rows of a vector table, in cells of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Vector components in a cell: 16,384 rows and 2,048 queries of 64 dimensions.
ROW_VALUES, QUERY_VALUES = 2 ** 20, 2 ** 17


def whole_numbers(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down; null for null vectors and null or non-finite components."""
    usable = vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return np.array(vectors.combine_chunks().flatten()).reshape(len(vectors), -1)


def _blocks(table: DataFrame, values: int) -> int:
    total = table.agg(F.sum(F.size("vector"))).first()[0] or 0
    return max(1, -(-total // values))


def meet(queries: DataFrame, rows: DataFrame, compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Call ``compare`` so that every query meets every row of its vector length exactly once.

    Both tables are stored ones with the columns ``row`` (a number of its own
    for each row) and ``vector``.  Rows are dealt by hash to blocks of about
    ``ROW_VALUES`` components and queries to blocks of about ``QUERY_VALUES``,
    so a task holds one block of each, whatever repeats in the data.  All columns
    of ``schema`` are of type long.
    """
    wide, high = _blocks(rows, ROW_VALUES), _blocks(queries, QUERY_VALUES)
    names = [column.split()[0] for column in schema.split(",")]

    def own_block(side: str, blocks: int) -> Column:
        return F.pmod(F.xxhash64("row", F.lit(side)), F.lit(blocks)).cast("int")

    def all_blocks(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    def compare_cell(cell_queries: pa.Table, cell_rows: pa.Table) -> pa.Table:
        cell_rows = cell_rows.rename_columns([name.removeprefix("held_") for name in cell_rows.column_names])
        lengths = [pc.list_value_length(side["vector"]) for side in (cell_queries, cell_rows)]
        common = set(lengths[0].unique().to_pylist()) & set(lengths[1].unique().to_pylist())
        found = [compare(*(side.filter(pc.equal(length, n)) for side, length in zip((cell_queries, cell_rows), lengths)))
                 for n in sorted(common)]
        return pa.concat_tables(found) if found else pa.table({name: pa.array([], pa.int64()) for name in names})

    asking = queries.withColumn("i", own_block("query", high)).withColumn("j", all_blocks(wide))
    # Both tables may come from one, and Spark loses columns when two sides of a cogroup share them.
    held = rows.select(all_blocks(high).alias("i"), own_block("row", wide).alias("j"),
                       *[F.col(name).alias(f"held_{name}") for name in rows.columns])
    return asking.groupBy("i", "j").cogroup(held.groupBy("i", "j")).applyInArrow(compare_cell, schema)


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The inner products of two sets of whole-number rows, exact as long as they fit in 64 bits."""
    if not len(a) or not len(b):
        return np.zeros((len(a), len(b)), np.int64)
    largest = float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1]
    if largest < 2 ** 53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def first_of_each(groups: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of each group's ``k`` highest scores, equal ones by ascending id."""
    order = np.lexsort((ids, -scores, groups))
    groups = groups[order]
    starts = np.append(True, groups[1:] != groups[:-1]) if len(groups) else np.empty(0, bool)
    first = np.maximum.accumulate(np.where(starts, np.arange(len(groups)), 0))
    return order[np.arange(len(groups)) - first < k]


def ranked(found: DataFrame, groups: list[str], score: str, item: str, k: int) -> DataFrame:
    """Add ``rank`` from 1: the ``k`` highest scores of each group, equal ones by ascending item."""
    order = Window.partitionBy(*groups).orderBy(F.desc(score), item)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

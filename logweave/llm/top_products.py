"""Exact top-k search by inner product with an impact-ordered, score-at-a-time index.

Vectors have whole-number components.  A posting is one component of one row;
what it adds to a query's score, the product with the query's component, is its
impact.  A block's index holds the postings in segments by the quantised size of
their values.  Queries sort their own components in the same way, so the sum of
both levels is the quantised impact of a segment.  Segments are added up from the
highest impact down, for many queries at a time.  The lengths of the parts not yet read
bound what they can still add.  A query stops when that proves all but a few rows to be
out, and scores those few exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.shared import stored
from logweave.llm.vector_blocks import exact_products, first_of_each, matrix, meet, ranked, whole_numbers

# A value of the next level is at most a quarter as large.
LEVELS, LEVEL_RATIO = 3, 4
# Queries that read the index together.
_TOGETHER = 128


def _by_level(vectors: np.ndarray) -> np.ndarray:
    """The components of each vector split by their size, largest level first; they add up to the vector."""
    size = np.abs(vectors)
    largest = size.max(axis=1, keepdims=True, initial=0)
    level = sum((size * LEVEL_RATIO ** i <= largest).astype(np.int8) for i in range(1, LEVELS))
    return np.stack([np.where(level == i, vectors, 0) for i in range(LEVELS)])


class ImpactIndex:
    """Posting segments of a block of whole-number vectors."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        self._largest = float(np.abs(vectors).max(initial=0)) * vectors.shape[1]
        self._segments = _by_level(vectors)
        squares = (self._segments.astype(np.float64) ** 2).sum(axis=2)
        # The length of what a row has at a level and all below it.
        self._rest = np.sqrt(np.vstack([squares[::-1].cumsum(axis=0)[::-1], np.zeros(len(vectors))]))

    def possible_members(self, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray]]:
        """For each query the rows among which its ``k`` highest scores are sure to be, with all that tie with the last."""
        n = len(self.vectors)
        reach = self._largest * float(np.abs(queries).max(initial=0))
        if n <= 4 * k or reach >= 2 ** 53:
            yield from ((i, np.arange(n)) for i in range(len(queries)))
            return
        # Sums of whole numbers up to these limits are exact.
        number = np.float32 if reach < 2 ** 24 else np.float64
        # Far above the rounding errors of lengths.
        slack = 1 + reach * 1e-6
        levels = [[i for i in range(LEVELS) if 0 <= impact - i < LEVELS] for impact in range(2 * LEVELS - 1)]
        segments = [np.hstack([self._segments[impact - i] for i in own]).astype(number).T for impact, own in enumerate(levels)]
        rest = [self._rest[[min(max(impact - i + 1, 0), LEVELS) for i in range(LEVELS)]].astype(number)
                for impact in range(len(levels))]
        shares = np.linspace(0, n, min(n, 8 * k) + 1, dtype=np.int64)
        for start in range(0, len(queries), _TOGETHER):
            asking = np.arange(start, min(start + _TOGETHER, len(queries)))
            parts = _by_level(queries[asking]).astype(number)
            gained = np.zeros((len(asking), n), number)
            for impact, own in enumerate(levels):
                gained += np.hstack([parts[i] for i in own]) @ segments[impact]
                most = np.linalg.norm(parts, axis=2).T @ rest[impact]
                most += gained
                # What the best rows of some shares of the block really score gives a floor for the k-th highest score.
                best = np.stack([gained[:, a:b].argmax(axis=1) + a for a, b in zip(shares, shares[1:])], axis=1)
                scores = np.einsum("qd,qbd->qb", queries[asking], self.vectors[best])
                floor = np.partition(scores, scores.shape[1] - k, axis=1)[:, -k]
                possible = most >= (floor - slack)[:, None].astype(number)
                done = possible.sum(axis=1) <= max(4 * k, n // 32)
                if impact == len(levels) - 1:
                    done[:] = True
                for i in np.flatnonzero(done).tolist():
                    yield int(asking[i]), np.flatnonzero(possible[i])
                if done.all():
                    break
                asking, gained, parts = asking[~done], gained[~done], parts[:, ~done]


def top_products(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64, id_column: str = "vec_id",
                 vector_column: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest inner product for each query row, itself left out.

    Components count as whole numbers: x times ``scale``, rounded down.  Returns
    ``query_id``, ``rank`` from 1, the found row's id and ``score``; equal scores
    go by ascending id.  Rows with a null id, null vectors, and vectors with
    null or non-finite components take no part; vectors of different lengths
    never meet.  Rows that share an id are rows of their own.  Scores must fit
    in 64 bits.
    """
    rows = stored(vectors.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"),
                                 is_query.alias("asks"), whole_numbers(F.col(vector_column), scale).alias("vector"))
                  .where("id is not null and size(vector) > 0"), "whole-vectors")

    def search(queries: pa.Table, block: pa.Table) -> pa.Table:
        wanted, held = matrix(queries["vector"]), matrix(block["vector"])
        index, ids, numbers = ImpactIndex(held), block["id"].to_numpy(), block["row"].to_numpy()
        asked, found, scores = [], [], []
        own = queries["row"].to_numpy()
        # One more than k, since the query's own row may be among them.
        for i, possible in index.possible_members(wanted, k + 1):
            possible = possible[numbers[possible] != own[i]]
            products = exact_products(wanted[i:i + 1], held[possible])[0]
            first = first_of_each(np.zeros(len(possible), np.int8), products, ids[possible], k)
            asked.append(np.full(len(first), i))
            found.append(ids[possible[first]])
            scores.append(products[first])
        query = np.concatenate(asked)
        return pa.table({"query": queries["row"].to_numpy()[query], "query_id": queries["id"].to_numpy()[query],
                         "id": np.concatenate(found), "score": np.concatenate(scores)})

    found = meet(rows.where("asks").drop("asks"), rows.drop("asks"), search,
                 "query long, query_id long, id long, score long")
    return (ranked(found, ["query"], "score", "id", k)
            .select("query_id", "rank", F.col("id").alias(id_column), "score"))


def embedding_top_products(spark, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth row of ``embeddings`` among all its rows."""
    return top_products(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)

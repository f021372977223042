"""Hard negatives for contrastive training, found with a multiway hyperplane tree.

The tree splits vectors by their nearest of several split points, and each split
point stores the range of its distances to every sibling's subtree.  A query looks
for rows within a ring around itself: the rows whose score lies in its window.  By the
triangle inequality its distance to a split point bounds those of the rows in the
ring, so siblings whose stored range misses these bounds are left out.  Leaves are scored
exactly.

Scores are inner products.  One more coordinate gives all stored vectors the same
length, so that a higher score is a smaller distance.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.shared import stored
from logweave.llm.vector_blocks import exact_products, first_of_each, matrix, meet, ranked, whole_numbers

SPLIT_POINTS, LEAF_ROWS = 16, 128
_NO_LIMIT = 2 ** 60
_NO_SCORE = -2 ** 61


class Split(NamedTuple):
    """Split points, the least and greatest distance from each (row) to each child (column), and the children."""

    points: np.ndarray
    least: np.ndarray
    greatest: np.ndarray
    children: list


class HyperplaneTree:
    """A tree over whole-number vectors; a leaf is an array of their positions."""

    def __init__(self, vectors: np.ndarray, split_points: int = SPLIT_POINTS, leaf_rows: int = LEAF_ROWS) -> None:
        self.vectors = vectors
        squares = (vectors.astype(np.float64) ** 2).sum(axis=1)
        self._square = float(squares.max())
        self._lifted = np.column_stack([vectors, np.sqrt(self._square - squares)])
        self._split_points, self._leaf_rows = split_points, leaf_rows
        # Far above the rounding errors of distances, so that no proof rests on them.
        self._slack = 1e-6 * (1 + self._square ** 0.5)
        self._root = self._build(np.arange(len(vectors)))

    def _distances(self, points: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(2 * self._square - 2 * (self._lifted[points] @ self._lifted[rows].T), 0))

    def _build(self, rows: np.ndarray) -> Split | np.ndarray:
        if len(rows) <= self._leaf_rows:
            return rows
        # Points far from each other: each next one is the farthest from those chosen so far.
        points, near = rows[:1], np.full(len(rows), np.inf)
        distances = np.empty((0, len(rows)))
        while len(points) <= self._split_points:
            distances = np.vstack([distances, self._distances(points[-1:], rows)])
            near = np.minimum(near, distances[-1])
            if near.max() <= self._slack or len(points) == self._split_points:
                break
            points = np.append(points, rows[near.argmax()])
        owner = distances.argmin(axis=0)
        members = [np.flatnonzero(owner == j) for j in range(len(points))]
        if max(map(len, members)) == len(rows):
            return rows
        kept = [own for own in members if len(own)]
        return Split(points, np.column_stack([distances[:, own].min(axis=1) for own in kept]),
                     np.column_stack([distances[:, own].max(axis=1) for own in kept]),
                     [self._build(rows[own]) for own in kept])

    def search(self, queries: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, ids: np.ndarray,
               skip: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each query's ``k`` highest scores from ``low`` to ``high``, equal ones by ascending id.

        ``ids`` belong to the stored vectors, and ``skip`` names a position
        that each query leaves out (-1: none).  Returns the numbers of the
        queries, the positions found and the scores.
        """
        best = np.full((len(queries), k), _NO_SCORE)
        found = np.full((len(queries), k), -1)
        squares = (queries.astype(np.float64) ** 2).sum(axis=1) + self._square
        inner = np.sqrt(np.maximum(squares - 2.0 * high, 0))[:, None] - self._slack
        waiting = [(self._root, np.flatnonzero(low <= high))]
        while waiting:
            node, asking = waiting.pop()
            # A full query looks for nothing below its k-th score.
            floor = np.maximum(low[asking], best[asking, -1])
            if isinstance(node, Split):
                outer = np.sqrt(np.maximum(squares[asking] - 2.0 * floor, 0))[:, None] + self._slack
                products = exact_products(queries[asking], self.vectors[node.points])
                own = np.sqrt(np.maximum(squares[asking, None] - 2.0 * products, 0))
                nearest, farthest = np.maximum(own - outer, inner[asking] - own), own + outer
                reached = ((nearest[:, :, None] <= node.greatest) & (farthest[:, :, None] >= node.least)).all(axis=1)
                waiting += [(child, asking[reached[:, j]]) for j, child in enumerate(node.children) if reached[:, j].any()]
                continue
            scores = exact_products(queries[asking], self.vectors[node])
            fits = (scores >= floor[:, None]) & (scores <= high[asking, None]) & (node != skip[asking, None])
            some = fits.any(axis=1)
            asking = asking[some]
            scores = np.column_stack([best[asking], np.where(fits[some], scores[some], _NO_SCORE)])
            rows = np.column_stack([found[asking], np.broadcast_to(node, (len(asking), len(node)))])
            order = np.lexsort((ids[rows], -scores))[:, :k]
            best[asking] = np.take_along_axis(scores, order, axis=1)
            found[asking] = np.take_along_axis(rows, order, axis=1)
        query, place = np.nonzero(best > _NO_SCORE)
        return query, found[query, place], best[query, place]


def _search_labels(queries: pa.Table, block: pa.Table, k: int, same_label: bool) -> pa.Table:
    """The best rows of a block for each query, from a tree per label: its own label's, or all others'."""
    wanted, held = matrix(queries["vector"]), matrix(block["vector"])
    asked_labels, anchors, low, high = (queries[name].to_numpy() for name in ("label", "anchor", "low", "high"))
    labels, numbers, ids = (block[name].to_numpy() for name in ("label", "row", "id"))
    parts = [(np.empty(0, np.int64),) * 3]
    for label in np.unique(labels):
        own, asking = np.flatnonzero(labels == label), np.flatnonzero((asked_labels == label) == same_label)
        if len(asking):
            place = {number: i for i, number in enumerate(numbers[own].tolist())}
            skip = np.array([place.get(anchor, -1) for anchor in anchors[asking].tolist()])
            query, row, score = HyperplaneTree(held[own]).search(
                wanted[asking], low[asking], high[asking], k, ids[own], skip)
            parts.append((asking[query], own[row], score))
    query, row, score = (np.concatenate(column) for column in zip(*parts))
    first = first_of_each(query, score, ids[row], k)
    return pa.table({"query": queries["row"].to_numpy()[query[first]], "id": ids[row[first]], "score": score[first]})


def _percent_floor(score: str, percent: int, more: int = 0) -> Column:
    """A whole hundredth of ``score * percent + more``, rounded down for negative scores as well."""
    product = F.col(score) * percent + more
    return ((product - F.pmod(product, F.lit(100))) / 100).cast("long")


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        low_percent: int = 30, high_percent: int = 90, scale: int = 256, id_column: str = "vec_id",
                        vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """For each anchor and each of its best ``positives``, the best rows of other labels that are not too near.

    A positive is another row of the anchor's label.  A negative's score lies
    between ``low_percent`` and ``high_percent`` of the positive's, bounds
    included.  Scores are inner products of components times ``scale``, rounded
    down; higher ones come first, equal ones by ascending id.  Returns
    ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id`` and both
    scores.  Rows with a null id or label, null vectors, and vectors with null
    or non-finite components take no part; vectors of different lengths never
    meet.  An anchor with no other row of its label gives no row.  Rows that
    share an id are rows of their own.  Scores must stay below 2 ** 53.
    """
    rows = stored(vectors.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"),
                                 F.col(label_column).alias("label"), is_anchor.alias("asks"),
                                 whole_numbers(F.col(vector_column), scale).alias("vector"))
                  .where("id is not null and label is not null and size(vector) > 0"), "whole-vectors")
    anchors, held = rows.where("asks").drop("asks"), rows.drop("asks")
    asking = anchors.select("row", F.col("row").alias("anchor"), "label", "vector",
                            F.lit(-_NO_LIMIT).alias("low"), F.lit(_NO_LIMIT).alias("high"))
    near = meet(asking, held, lambda queries, block: _search_labels(queries, block, positives, True),
                "query long, id long, score long")
    chosen = stored(
        ranked(near, ["query"], "score", "id", positives)
        .join(anchors.select(F.col("row").alias("query"), F.col("id").alias("anchor_id"), "label", "vector"), "query")
        .select(F.monotonically_increasing_id().alias("row"), F.col("query").alias("anchor"), "anchor_id",
                F.col("id").alias("positive_id"), F.col("score").alias("positive_score"), "label", "vector",
                _percent_floor("score", low_percent, 99).alias("low"), _percent_floor("score", high_percent).alias("high")),
        "positives")
    far = meet(chosen.select("row", "anchor", "label", "vector", "low", "high"), held,
               lambda queries, block: _search_labels(queries, block, negatives, False), "query long, id long, score long")
    return (ranked(far, ["query"], "score", "id", negatives)
            .join(chosen.select(F.col("row").alias("query"), "anchor_id", "positive_id", "positive_score"), "query")
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))

"""Common sub-expressions of many queries that each sum up term scores.

Queries that share terms share parts of their sums.  Terms that occur in just
the same queries form one part.  Then parts that follow each other in several
queries, in the order of how many queries use them, are joined to a new part,
round by round, until no pair repeats.  The parts form a DAG: every one is added
up once per document, whichever number of queries leads to it.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np


class Runs(NamedTuple):
    """Lists of numbers, one after the other; every list has at least one."""

    members: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, lists: list[list[int]]) -> Runs:
        sizes = [len(own) for own in lists]
        return cls(np.array([x for own in lists for x in own], np.int64), np.cumsum([0, *sizes])[:-1].astype(np.int64))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Add up the rows of ``values`` that each list names."""
        if not len(self.starts):
            return np.zeros((0, values.shape[1]), values.dtype)
        return np.add.reduceat(values[self.members], self.starts, axis=0)


class SharedSums(NamedTuple):
    """How to get from term scores to the sums of all queries.

    ``terms`` builds the first parts, each of ``joins`` a round of further parts
    from two earlier ones, and ``queries`` the sums.
    """

    terms: Runs
    joins: list[tuple[np.ndarray, np.ndarray]]
    queries: Runs

    @property
    def size(self) -> int:
        """The number of parts."""
        return len(self.terms.starts) + sum(len(left) for left, _ in self.joins)

    def evaluate(self, scores: np.ndarray) -> np.ndarray:
        """The sum of each query (row) for each document (column) from the scores of terms."""
        parts = self.terms.sums(scores)
        for left, right in self.joins:
            parts = np.concatenate([parts, parts[left] + parts[right]])
        return self.queries.sums(parts)


def share_sums(queries: list[Counter]) -> SharedSums:
    """Plan the sums of queries given as counts of term numbers; a term counts as often as it repeats."""
    users: dict[tuple[int, int], list[int]] = {}
    for number, terms in enumerate(queries):
        for term, repeats in sorted(terms.items()):
            for copy in range(repeats):
                users.setdefault((term, copy), []).append(number)
    alike: dict[tuple[int, ...], list[int]] = {}
    for (term, _), own in users.items():
        alike.setdefault(tuple(own), []).append(term)
    parts = sorted(alike.items(), key=lambda part: (-len(part[0]), part[0]))
    lines: list[list[int]] = [[] for _ in queries]
    for part, (own, _) in enumerate(parts):
        for number in own:
            lines[number].append(part)
    joins, count = [], len(parts)
    while True:
        repeats = Counter(pair for line in lines for pair in zip(line, line[1:]))
        made: dict[tuple[int, int], int] = {}
        for number, line in enumerate(lines):
            joined, i = [], 0
            while i < len(line):
                pair, following = tuple(line[i:i + 2]), tuple(line[i + 1:i + 3])
                if repeats[pair] > 1 and repeats[following] <= repeats[pair]:
                    joined.append(made.setdefault(pair, count + len(made)))
                    i += 2
                else:
                    joined.append(line[i])
                    i += 1
            lines[number] = joined
        if not made:
            return SharedSums(Runs.of([terms for _, terms in parts]), joins, Runs.of(lines))
        joins.append(tuple(np.array(side, np.int64) for side in zip(*made)))
        count += len(made)

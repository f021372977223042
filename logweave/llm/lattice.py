"""Lattice hashing: random projections of vectors to cells of the E8 lattice.

E8 packs eight dimensions more tightly than a grid does, so its cells are
rounder and near vectors share one more often.  Each table projects a vector to
eight random directions and enters it in the cell of the nearest lattice point
and in the neighbouring cells that are next nearest.
"""

from __future__ import annotations

from itertools import combinations, product

import numpy as np


def neighbour_steps() -> np.ndarray:
    """The 240 shortest vectors of E8, which lead from a cell to its neighbours."""
    steps = []
    for i, j in combinations(range(8), 2):
        for a, b in product((1.0, -1.0), repeat=2):
            step = np.zeros(8)
            step[i], step[j] = a, b
            steps.append(step)
    steps += [np.array(signs) for signs in product((0.5, -0.5), repeat=8) if signs.count(-0.5) % 2 == 0]
    return np.array(steps)


def _nearest_even(points: np.ndarray) -> np.ndarray:
    """The nearest whole-number points whose coordinates have an even sum."""
    whole = np.rint(points)
    error = points - whole
    odd = np.flatnonzero(whole.sum(axis=1) % 2 != 0)
    worst = np.abs(error[odd]).argmax(axis=1)
    whole[odd, worst] += np.where(error[odd, worst] >= 0, 1, -1)
    return whole


def nearest_lattice_points(points: np.ndarray) -> np.ndarray:
    """The nearest E8 point of each row: even sums of whole numbers, or all of them shifted by a half."""
    plain, shifted = _nearest_even(points), _nearest_even(points - 0.5) + 0.5
    nearer = ((points - plain) ** 2).sum(axis=1) <= ((points - shifted) ** 2).sum(axis=1)
    return np.where(nearer[:, None], plain, shifted)


class LatticeTables:
    """Hash tables over E8 cells for vectors of one length."""

    def __init__(self, dimensions: int, tables: int, probes: int, cell: float, seed: int = 7) -> None:
        """``cell`` is the lattice's scale in units of a unit vector's length; ``probes`` the cells per table."""
        random = np.random.default_rng(seed)
        self.tables, self.probes = tables, probes
        self._directions = random.standard_normal((tables, dimensions, 8)) / (8 ** 0.5 * cell)
        self._offsets = random.random((tables, 8))
        self._mix = random.integers(1, 2 ** 63, (tables, 9), dtype=np.uint64) | np.uint64(1)
        self._steps = neighbour_steps()

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """The codes of the cells that each unit vector enters, ``probes`` per table, as int64."""
        found = []
        for table in range(self.tables):
            points = vectors @ self._directions[table] + self._offsets[table]
            own = nearest_lattice_points(points)
            cells = [own]
            if self.probes > 1:
                along = (points - own) @ self._steps.T
                nearest = np.argpartition(-along, self.probes - 2, axis=1)[:, :self.probes - 1]
                cells += [own + self._steps[nearest[:, k]] for k in range(self.probes - 1)]
            mix = self._mix[table]
            for cell in cells:
                whole = np.rint(cell * 2).astype(np.int64).view(np.uint64)
                code = (whole * mix[:8]).sum(axis=1, dtype=np.uint64) + mix[8]
                found.append((code ^ code >> np.uint64(29)) * mix[8])
        return np.column_stack(found).view(np.int64)

"""Prediction by partial matching (PPM) over the bytes of whole texts.

The context of a byte is the ``ORDER`` bytes before it, across spaces.  A byte
that never followed a context escapes to the context that is one byte shorter,
where the bytes already ruled out are excluded.  A context and its next byte are
packed into one number with the next byte lowest, so the shorter contexts are
its lower bytes, and a text's code length is a sum over its packed numbers.

All contexts that end with the same two bytes can be worked out by themselves:
what they share with others are only the ``roots``, the contexts of one byte.
"""

from __future__ import annotations

import numpy as np

ORDER = 5
BEFORE_TEXT = b" " * ORDER


def context_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of some non-empty texts packed with its context, and where each text starts."""
    joined = np.frombuffer(b"".join([BEFORE_TEXT + text for text in texts]), np.uint8)
    packed = np.zeros(max(len(joined) - ORDER, 0), np.int64)
    for i in range(ORDER + 1):
        packed <<= 8
        packed |= joined[i:i + len(packed)]
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
    starts = ends - np.diff(ends, prepend=0)
    parts = [packed[start + ORDER * i:end + ORDER * i] for i, (start, end) in enumerate(zip(starts, ends))]
    return np.concatenate(parts) if parts else packed, starts


def sum_rows(place: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """Sum the rows that share a place."""
    return np.column_stack([np.bincount(place, column, n) for column in rows.T]).reshape(n, rows.shape[1])


def _longer(keys: np.ndarray, counts: np.ndarray, lower: np.ndarray, discount: float) -> np.ndarray:
    """Log10 chances of bytes after contexts, from the chances ``lower`` after contexts one byte shorter."""
    contexts, place = np.unique(keys >> 8, return_inverse=True)
    seen = counts > 0
    total = sum_rows(place, counts, len(contexts))
    left = discount * sum_rows(place, seen, len(contexts)) / np.maximum(total, 1)
    open_below = np.maximum(1 - sum_rows(place, np.where(seen, 10 ** lower, 0), len(contexts)), 1e-12)
    escape = np.log10(np.where(total > 0, left / open_below, 1))
    chance = np.where(seen, counts - discount, 1) / np.maximum(total[place], 1)
    return np.where(seen, np.log10(chance), escape[place] + lower)


def root_chances(keys: np.ndarray, counts: np.ndarray, discounts: list[float]) -> np.ndarray:
    """Log10 chances of bytes after one byte; ``keys`` are distinct, ``counts`` has a column per group."""
    single = sum_rows(keys & 255, counts, 256)
    seen, total = single > 0, single.sum(axis=0)
    # Bytes never seen share what the seen ones give up.
    never = np.maximum(256 - seen.sum(axis=0), 1)
    rest = np.where(total > 0, discounts[0] * seen.sum(axis=0) / np.maximum(total, 1) / never, 1 / 256)
    chance = np.where(seen, (single - discounts[0]) / np.maximum(total, 1), rest)
    return _longer(keys, counts, np.log10(chance)[keys & 255], discounts[1])


def chances(keys: np.ndarray, counts: np.ndarray, roots: tuple[np.ndarray, np.ndarray],
            discounts: list[float]) -> np.ndarray:
    """Log10 chances of bytes after full contexts, a column per group.

    ``keys`` are distinct and have every key whose context ends with the same
    two bytes as one of them.  ``roots`` are sorted keys of one-byte contexts and
    their chances.  ``discounts`` is what each seen byte gives up, per order.
    """
    known, lower = roots
    for order in range(2, ORDER + 1):
        own, place = np.unique(keys & (256 ** (order + 1) - 1), return_inverse=True)
        shorter = own & (256 ** order - 1)
        lower = _longer(own, sum_rows(place, counts, len(own)), lower[np.searchsorted(known, shorter)],
                        discounts[order])
        known = own
    return lower[np.searchsorted(known, keys)]


class KeyIndex:
    """Finds the places of packed keys, many at a time, in a hash table with open addresses."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys = np.append(keys, -1)  # the last stands for a free slot
        self.bits = max(4, int(len(keys)).bit_length() + 1)
        self.slots = np.full(2 ** self.bits, -1, np.int32)
        left, at = np.arange(len(keys), dtype=np.int32), self._slot(keys)
        while len(left):
            free = self.slots[at] < 0
            self.slots[at[free]] = left[free]
            lost = self.slots[at] != left
            left, at = left[lost], (at[lost] + 1) & (2 ** self.bits - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).view(np.int64)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The place of each key, or -1."""
        at = self._slot(wanted)
        found = self.slots[at]
        wrong = np.flatnonzero(self.keys[found] != wanted)
        while len(wrong := wrong[found[wrong] >= 0]):
            at[wrong] = (at[wrong] + 1) & (2 ** self.bits - 1)
            found[wrong] = self.slots[at[wrong]]
            wrong = wrong[self.keys[found[wrong]] != wanted[wrong]]
        return found

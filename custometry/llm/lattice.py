"""The E8 lattice as a hash for vectors."""

from __future__ import annotations

from itertools import combinations, product

import numpy as np


def _shortest() -> np.ndarray:
    """The 240 shortest vectors of E8: a lattice point's nearest neighbours."""
    whole = []
    for i, j in combinations(range(8), 2):
        for a, b in product((1, -1), repeat=2):
            whole.append(np.eye(8)[i] * a + np.eye(8)[j] * b)
    halves = [np.array(signs) / 2 for signs in product((1, -1), repeat=8) if np.prod(signs) > 0]
    return np.array(whole + halves)


NEIGHBOURS = _shortest()


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest whole-number points whose coordinates have an even sum."""
    near = np.rint(x)
    odd = np.flatnonzero(near.sum(1) % 2)
    worst = np.abs(x - near)[odd].argmax(1)
    near[odd, worst] += np.where(x[odd, worst] >= near[odd, worst], 1, -1)
    return near


def nearest_points(x: np.ndarray) -> np.ndarray:
    """The E8 point nearest to each row: of the even whole points and those moved by a half."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(1) <= ((x - half) ** 2).sum(1)
    return np.where(closer[:, None], whole, half)


def nearest_cells(x: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest point and the ``count`` closest of its neighbours, with squared distances."""
    own = nearest_points(x)
    rest = x - own
    along = rest @ NEIGHBOURS.T
    best = np.argpartition(-along, count, axis=1)[:, :count]
    cells = np.concatenate([own[:, None], own[:, None] + NEIGHBOURS[best]], 1)
    return cells, ((x[:, None] - cells) ** 2).sum(2)

"""Cells of the E8 lattice for locality-sensitive hashing of directions.

A unit vector is projected onto random orthogonal directions, eight at a time; each
eight coordinates are decoded to the nearest E8 lattice point.  The points of a
table's projections together name its cell.  Cells grow finer with the number of vectors,
so that a cell holds about as many at every size, and more tables make up for the pairs
that finer cells part.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np

from .hashing import mix

POINTS = 2
PROBES = 5


@dataclass(frozen=True)
class Resolution:
    """How finely directions are cut, and how often."""

    scale: float
    tables: int


def resolution_for(vectors: int) -> Resolution:
    """Cells for so many vectors.

    The number of cells grows with about the 14th power of the scale.  At a cosine of 0.95, measured on random pairs,
    more than 99 in 100 share a cell at every size from 5,000 to 100 million vectors.
    """
    return Resolution(1.4 * (max(vectors, 5_000) / 5_000) ** (1 / 14), round(12 * (max(vectors, 80_000) / 80_000) ** 0.22))


@cache
def _projections(dimension: int, resolution: Resolution) -> np.ndarray:
    """For each table, ``8 * POINTS`` random directions, orthogonal as far as the dimension allows."""
    rng = np.random.default_rng(20240229 + dimension)
    tables = []
    for _ in range(resolution.tables):
        rows = [np.linalg.qr(rng.standard_normal((dimension, min(dimension, 8 * POINTS))))[0].T
                for _ in range(-(-8 * POINTS // dimension))]
        tables.append(np.concatenate(rows)[:8 * POINTS] * resolution.scale * np.sqrt(dimension / 8))
    return np.concatenate(tables)


def _nearest_two(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The two nearest points with integer coordinates of even sum, and their squared distances."""
    near = np.rint(x)
    error = x - near
    gain = 1 - 2 * np.abs(error)  # what the squared distance grows by when a coordinate takes its other neighbour
    order = np.argsort(gain, axis=1)
    rows = np.arange(len(x))
    first, second = order[:, 0], order[:, 1]
    odd = near.sum(axis=1) % 2 != 0
    step = np.where(error >= 0, 1.0, -1.0)
    base = (error ** 2).sum(axis=1)
    best, other = near.copy(), near.copy()
    best[rows[odd], first[odd]] += step[rows[odd], first[odd]]
    other[rows, second] += step[rows, second]
    other[rows[~odd], first[~odd]] += step[rows[~odd], first[~odd]]
    return (best, base + np.where(odd, gain[rows, first], 0), other,
            base + gain[rows, second] + np.where(odd, 0, gain[rows, first]))


def _points(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and squared distances of four near E8 points of each row, nearest first."""
    found = []
    for shift in (0.0, 0.5):  # E8 is the even-sum integer points and the same points moved by a half
        a, da, b, db = _nearest_two(x - shift)
        found += [(a + shift, da), (b + shift, db)]
    names = np.zeros((len(x), 4), np.uint64)
    for k, (point, _) in enumerate(found):
        for column in (2 * point).astype(np.int64).view(np.uint64).T:
            names[:, k] = mix(names[:, k] * np.uint64(3) + column)
    distance = np.stack([d for _, d in found], axis=1)
    order = np.argsort(distance, axis=1, kind="stable")
    return np.take_along_axis(names, order, 1), np.take_along_axis(distance, order, 1)


def cells(units: np.ndarray, resolution: Resolution) -> np.ndarray:
    """Cells of each unit vector by table: its own first, then the ``PROBES`` nearest others (n, tables, 1 + PROBES)."""
    n, tables = len(units), resolution.tables
    projected = (units @ _projections(units.shape[1], resolution).T).reshape(n * tables * POINTS, 8)
    names, distances = (a.reshape(n * tables, POINTS, 4) for a in _points(projected))
    name, distance = np.zeros((n * tables, 1), np.uint64), np.zeros((n * tables, 1))
    for k in range(POINTS):
        name = mix(name[:, :, None] + mix(names[:, None, k] + np.uint64(k + 1))).reshape(n * tables, -1)
        distance = (distance[:, :, None] + distances[:, None, k]).reshape(n * tables, -1)
    order = np.argsort(distance, axis=1, kind="stable")[:, :1 + PROBES]
    name = np.take_along_axis(name, order, 1).reshape(n, tables, 1 + PROBES)
    return mix(name + np.arange(1, tables + 1, dtype=np.uint64)[None, :, None])

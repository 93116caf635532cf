"""Locality-sensitive hashing with p-stable projections (Datar et al., 2004) and multi-probing (Lv et al., 2007)."""

from itertools import product

import numpy as np

from faremart.llm.arrays import expand_ranges, find_runs

_NUM_TABLES = 24
_NUM_PROJECTIONS = 10
_NUM_PERTURBATIONS = 256


class PStableLSH:
    """Hash tables that quantize Gaussian projections into slots of ``width``, so nearby vectors tend to collide.

    A bucket key is a weighted sum of slot numbers, so computing a neighbouring bucket's key takes one addition.
    """

    def __init__(self, dimensions: int, width: float):
        rng = np.random.default_rng(dimensions)
        shape = (_NUM_TABLES, _NUM_PROJECTIONS)
        self._directions = (
            rng.standard_normal((dimensions, _NUM_TABLES * _NUM_PROJECTIONS)) / width
        )
        self._shifts = rng.random(shape)
        # These integers are small enough for their sums to be exact in floating point.
        self._weights = rng.integers(1, 2**40, shape).astype(float)
        self._table_keys = rng.integers(1, 2**50, _NUM_TABLES).astype(float)
        self._perturbations = _build_probe_sequence()

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in every table."""
        return self._keys(np.floor(self._project(vectors))).astype(np.int64)

    def probes(self, query: np.ndarray, count: int | None = None) -> np.ndarray:
        """Return the bucket keys to probe across all tables, from most to least likely to contain a neighbour.

        The likelihood decreases with the sum of squared distances from the query to the slot boundaries crossed.
        """
        [projections] = self._project(query[None])
        slots = np.floor(projections)
        boundary_distances = np.hstack([projections - slots, slots + 1 - projections])
        boundary_order = np.argsort(boundary_distances, axis=1)
        key_deltas = np.take_along_axis(
            np.hstack([-self._weights, self._weights]), boundary_order, axis=1
        )
        costs = (
            np.take_along_axis(boundary_distances, boundary_order, axis=1) ** 2
            @ self._perturbations
        ).ravel()
        keys = (self._keys(slots)[:, None] + key_deltas @ self._perturbations).ravel()
        selected = (
            np.argpartition(costs, count - 1)[:count]
            if count
            else np.arange(len(costs))
        )
        return keys[selected[np.argsort(costs[selected])]].astype(np.int64)

    def probes_needed(self, query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Return the probe count needed to retrieve each vector: at least one per table, or infinity if unreachable."""
        probe_keys = self.probes(query)
        vector_keys = self.buckets(vectors)
        order = np.argsort(probe_keys)
        positions = order.take(
            probe_keys.searchsorted(vector_keys, sorter=order), mode="clip"
        )
        return (
            np.where(probe_keys[positions] == vector_keys, positions + 1, np.inf)
            .min(axis=1)
            .clip(min=_NUM_TABLES)
        )

    def _project(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors @ self._directions).reshape(
            -1, _NUM_TABLES, _NUM_PROJECTIONS
        ) + self._shifts

    def _keys(self, slots: np.ndarray) -> np.ndarray:
        return (slots * self._weights).sum(axis=-1) + self._table_keys


def _build_probe_sequence() -> np.ndarray:
    """Build a mask of slot boundaries crossed, with a row per boundary (nearest first) and a column per perturbation.

    Each projection may cross its near or its far boundary. The perturbations with the lowest expected cost are kept.
    """
    choices = np.array(list(product(range(3), repeat=_NUM_PROJECTIONS)))
    crossed = np.hstack([choices == 1, (choices == 2)[:, ::-1]])
    near_distances = np.arange(1, _NUM_PROJECTIONS + 1) / (2 * _NUM_PROJECTIONS + 2)
    costs = crossed @ np.concatenate([near_distances, 1 - near_distances[::-1]]) ** 2
    return crossed[np.argsort(costs, kind="stable")[:_NUM_PERTURBATIONS]].T.astype(
        float
    )


class BucketIndex:
    """An inverted index from bucket key to vectors across all tables, built from each vector's keys."""

    def __init__(self, keys: np.ndarray):
        order = np.argsort(keys.ravel())
        self._size = len(keys)
        self._members = order // keys.shape[1]
        self._starts, self._lengths = find_runs(keys.ravel()[order])
        self._keys = keys.ravel()[order[self._starts]]

    def merged(self, probe_keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the vectors in any of the probed buckets."""
        indices = np.minimum(self._keys.searchsorted(probe_keys), len(self._keys) - 1)
        indices = indices[self._keys[indices] == probe_keys]
        mask = np.zeros(self._size, bool)
        mask[
            self._members[expand_ranges(self._starts[indices], self._lengths[indices])]
        ] = True
        return mask

"""Multi-probe LSH with 2-stable projections (Datar et al., 2004; Lv et al., 2007).

Inner product search is reduced to Euclidean search by scaling all vectors into the unit ball and
lifting them onto the unit sphere with one extra coordinate (Neyshabur and Srebro, 2015).
"""

import heapq
from typing import NamedTuple

import numpy as np

from cubeloom.llm.batches import lengths_to_offsets, concat_ranges


class HashFamily(NamedTuple):
    """Tables of random projections, each quantised into slots; a vector's slots define its bucket.

    ``steps`` has one row per probe, marking which of a query's slot boundaries (ordered nearest
    first) the probe crosses.
    """

    longest: float
    projections: np.ndarray
    shifts: np.ndarray
    multipliers: np.ndarray
    steps: np.ndarray

    @classmethod
    def draw(
        cls,
        max_norm: float,
        shape: tuple[int, int, int],
        width: float,
        num_probes: int,
        seed: int,
    ) -> "HashFamily":
        """Sample a family of ``shape`` (dims, tables, hashes per table) for norms <= ``max_norm``."""
        rng = np.random.default_rng(seed)
        projections = rng.standard_normal((shape[0] + 1, *shape[1:])) / width
        multipliers = rng.integers(1 << 62, size=shape[1:])
        perturbations = generate_perturbation_sets(shape[2], num_probes)
        return cls(
            max_norm, projections, rng.random(shape[1:]), multipliers, perturbations
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket key of each vector in each table."""
        scaled = vectors / self.longest
        extra_coord = np.sqrt(np.maximum(0, 1 - np.square(scaled).sum(axis=1)))
        return self._keys(self._places(scaled, extra_coord))

    def probes(self, queries: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe for each query in each table, most promising first."""
        unit_queries = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        projected = self._places(unit_queries, np.zeros(len(queries)))
        boundary_order = np.argsort(
            np.concatenate([projected % 1, 1 - projected % 1], axis=2), axis=2
        )
        key_deltas = np.concatenate([-self.multipliers, self.multipliers], axis=1)[None]
        sorted_deltas = np.take_along_axis(key_deltas, boundary_order, axis=2)
        return self._keys(projected)[:, :, None] + sorted_deltas @ self.steps.T

    def _places(self, points: np.ndarray, extra_coord: np.ndarray) -> np.ndarray:
        return (
            np.tensordot(np.column_stack([points, extra_coord]), self.projections, 1)
            + self.shifts
        )

    def _keys(self, projected: np.ndarray) -> np.ndarray:
        keys = (np.floor(projected).astype(np.int64) * self.multipliers).sum(axis=2)
        return keys + np.arange(len(self.multipliers))


class HashTables:
    """A family's LSH tables over a set of vectors, indexed by the low bits of the bucket key."""

    def __init__(self, family: HashFamily, vectors: np.ndarray):
        keys = family.buckets(vectors)
        self._mask = (2 << keys.size.bit_length()) - 1
        self._count = len(vectors)
        slots = keys.ravel() & self._mask
        order = np.argsort(slots)
        self._rows = order // keys.shape[1]
        self._keys = keys.ravel()[order]
        self._starts = lengths_to_offsets(
            np.bincount(slots, minlength=self._mask + 1)
        ).astype(np.int32)

    def candidates(self, probes: np.ndarray) -> np.ndarray:
        """Return the distinct row indices in the buckets probed by one query."""
        slots = probes.ravel() & self._mask
        starts = self._starts[slots]
        sizes = self._starts[slots + 1] - starts
        entries = concat_ranges(starts, sizes)
        is_candidate = np.zeros(self._count, bool)
        is_candidate[
            self._rows[entries[self._keys[entries] == np.repeat(probes, sizes)]]
        ] = True
        return np.flatnonzero(is_candidate)


def generate_perturbation_sets(num_hashes: int, max_sets: int) -> np.ndarray:
    """Return up to ``max_sets`` sets of boundaries to cross, by ascending expected squared distance.

    With a query's 2 * num_hashes boundaries sorted by distance, the j-th and the j-th from the end
    belong to the same hash and cannot both be crossed. Applying shift and expand to a set's last
    element generates every set exactly once and never lowers the cost.
    """
    ranks = np.arange(1, num_hashes + 1)
    near_costs = ranks * (ranks + 1) / (4 * (num_hashes + 1) * (num_hashes + 2))
    costs = np.concatenate(
        [near_costs, (1 - ranks / (num_hashes + 1) + near_costs)[::-1]]
    ).tolist()
    selected, heap = [()], [(costs[0], (0,))]
    while heap and len(selected) < max_sets:
        cost, crossed = heapq.heappop(heap)
        if not any(2 * num_hashes - 1 - j in crossed for j in crossed):
            selected.append(crossed)
        if (next_index := crossed[-1] + 1) < 2 * num_hashes:
            expanded_cost = cost + costs[next_index]
            heapq.heappush(
                heap, (expanded_cost - costs[crossed[-1]], (*crossed[:-1], next_index))
            )
            heapq.heappush(heap, (expanded_cost, (*crossed, next_index)))
    return np.array(
        [[j in crossed for j in range(2 * num_hashes)] for crossed in selected], int
    )

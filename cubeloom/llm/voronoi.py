"""Metric-space similarity join within one region, using pivot-based Voronoi partitioning.

Jaccard distance (1 - similarity) satisfies the triangle inequality. If x is nearest to pivot p
and y is within distance ``reach`` of x, then y is at most 2 * reach further from p than from its
own nearest pivot, and at most ``reach`` further from p than x is. A cell that also includes these
boundary documents can therefore be joined independently.

A region must emit the links that involve its *open* documents; the rest are only match candidates.
"""

from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from cubeloom.llm.batches import lengths_to_offsets

PIVOTS = 16

Link = tuple[int, int, float]


class LinkCriteria(NamedTuple):
    """The similarity threshold, and whether to emit links between already connected sets."""

    threshold: Fraction
    every_link: bool

    @property
    def reach(self) -> float:
        """The maximum distance between linked sets, plus a floating-point tolerance."""
        return float(1 - self.threshold) + 1e-9


class Cell(NamedTuple):
    """The documents in a Voronoi cell and its boundary window, as indices into the region.

    ``home`` masks the open documents nearest to this cell. ``loose`` masks those not already
    connected through its pivots. Every remaining link has a ``home`` and a ``loose`` endpoint,
    which may be the same document.
    """

    members: np.ndarray
    distance: np.ndarray
    home: np.ndarray
    loose: np.ndarray


def join_region(
    ids: np.ndarray,
    sets: Sequence[np.ndarray],
    is_open: np.ndarray,
    criteria: LinkCriteria,
) -> Iterator[Link]:
    """Yield the links of a region that fits in memory, selecting pivots in input order.

    Pivots are compared with the whole region and then removed, so the recursion terminates and
    never computes more distances than a brute-force comparison of each open set with all others.
    """
    pending = [(np.arange(len(ids)), is_open)]
    while pending:
        members, is_open = pending.pop()
        if len(members) < 2 or not is_open.any():
            continue
        is_pivot = is_open & (np.cumsum(is_open) <= PIVOTS)
        member_sets, pivots = [sets[i] for i in members], members[is_pivot]
        pivot_sets = [sets[i] for i in pivots]
        links, cells = split(
            ids[members],
            member_sets,
            is_open,
            is_pivot,
            ids[pivots],
            pivot_sets,
            criteria,
        )
        yield from links
        for cell in cells:
            in_range = (
                cell.distance
                <= cell.distance[cell.home].max(initial=-1) + criteria.reach
            )
            next_open = min(
                cell.home[in_range], cell.loose[in_range], key=np.count_nonzero
            )
            pending.append((members[cell.members[in_range]], next_open))


def split(
    ids: np.ndarray,
    sets: Sequence[np.ndarray],
    is_open: np.ndarray,
    is_pivot: np.ndarray,
    pivot_ids: np.ndarray,
    pivot_sets: Sequence[np.ndarray],
    criteria: LinkCriteria,
) -> tuple[list[Link], list[Cell]]:
    """Find the exact links from ``sets`` to the pivots and partition the non-pivots into cells.

    Unless ``every_link`` is set, connected pivots share a cell. A cluster of near-duplicates then
    stays together with few unconnected members and is processed in linear time.
    """
    similarity, linked = _compare(sets, pivot_sets, criteria.threshold)
    rows, columns = np.nonzero(linked & (ids[:, None] != pivot_ids))
    link_arrays = (ids[rows], pivot_ids[columns], similarity[rows, columns])
    links = list(zip(*(values.tolist() for values in link_arrays)))
    if is_pivot.all():
        return links, []

    groups = np.eye(len(pivot_ids), dtype=bool)
    if not criteria.every_link:
        pivot_adjacency = _compare(pivot_sets, pivot_sets, criteria.threshold)[1]
        groups = np.unique(
            np.linalg.matrix_power(pivot_adjacency, len(pivot_ids)), axis=0
        )
    distances = 1 - np.stack(
        [similarity[:, group].max(axis=1) for group in groups], axis=1
    )
    min_distance = distances.min(axis=1)
    # Ties are common because unrelated sets are all at distance 1. Break them by id to avoid skew.
    tiebreak = (ids[:, None] % len(groups) + np.arange(len(groups))) % len(groups)
    nearest = np.where(
        distances == min_distance[:, None], tiebreak, len(groups)
    ).argmin(axis=1)

    cells = []
    for cell_index, group in enumerate(groups):
        in_window = distances[:, cell_index] <= min_distance + 2 * criteria.reach
        # Two open sets only need to be compared once, in the lower-indexed of their cells.
        members = np.flatnonzero(
            in_window & ~is_pivot & (~is_open | (cell_index <= nearest))
        )
        is_home = is_open[members] & (nearest[members] == cell_index)
        needs_links = criteria.every_link | ~linked[members][:, group].any(axis=1)
        cells.append(
            Cell(members, distances[members, cell_index], is_home, needs_links)
        )
    return links, cells


def to_star_edges(links: Iterable[Link]) -> list[tuple[int, int]]:
    """Use union-find to link each document to the minimum id in its connected component."""
    parents = {}

    def find_root(node: int) -> int:
        while (parent := parents.get(node, node)) != node:
            parents[node] = parents.get(parent, parent)
            node = parent
        return node

    for src, dst, _ in links:
        low, high = sorted((find_root(src), find_root(dst)))
        if low != high:
            parents[high] = low
    return [(node, find_root(node)) for node in list(parents)]


def _compare(
    sets: Sequence[np.ndarray], pivots: Sequence[np.ndarray], threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return set-to-pivot Jaccard similarities and an exact mask of those meeting ``threshold``."""
    pivot_elements = np.sort(np.concatenate(pivots))
    elements = np.concatenate(sets)
    sizes = np.array([len(values) for values in sets])
    indices = np.searchsorted(pivot_elements, elements)
    indices[
        pivot_elements[np.minimum(indices, len(pivot_elements) - 1)] != elements
    ] = len(pivot_elements)
    starts = lengths_to_offsets(sizes)[:-1]
    intersection = np.empty((len(sets), len(pivots)), np.int64)
    for pivot_index, pivot in enumerate(pivots):
        in_pivot = np.zeros(len(pivot_elements) + 1, np.int32)
        in_pivot[np.searchsorted(pivot_elements, pivot)] = 1
        intersection[:, pivot_index] = np.add.reduceat(in_pivot[indices], starts)
    union = sizes[:, None] + np.array([len(values) for values in pivots]) - intersection
    return (
        intersection / union,
        intersection * threshold.denominator >= union * threshold.numerator,
    )

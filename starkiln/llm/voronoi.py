"""Voronoi partitioning of sets by Jaccard distance: the per-task logic of :mod:`starkiln.llm.metric_join`.

A region holds residents (sets assigned to it) and visitors (replicas), and covers all pairs that include a resident.
To split it, some residents become pivots and are compared with every member, which resolves their pairs. Every other
resident is assigned to its nearest pivot's cell. By the triangle inequality, a set can have a match in a cell only if
that pivot is at most two radii farther than its nearest, so it is replicated only there (Jacox and Samet, 2008).
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np

from starkiln.llm.arrays import sizes_to_offsets, concat_ranges, sums

N_PIVOTS = 16
NO_CELL = -1

# A region with at most this many residents uses all of them as pivots, which ends the recursion.
_MAX_LEAF_PIVOTS = 3 * N_PIVOTS
_ROUNDING_TOLERANCE = 1e-9


class LinkRule(NamedTuple):
    """The minimum Jaccard similarity for a link. If ``spanning``, links between already connected sets may be omitted."""

    min_percent: int
    spanning: bool


class RaggedSets(NamedTuple):
    """Non-empty sets as a ragged array, with their elements renumbered from 0 to ``universe - 1``."""

    elements: np.ndarray
    offsets: np.ndarray
    universe: int

    @classmethod
    def of(cls, values: np.ndarray, offsets: np.ndarray) -> Self:
        unique_values, elements = np.unique(values, return_inverse=True)
        return cls(elements, offsets, len(unique_values))

    def overlaps(
        self, members: np.ndarray, pivots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection and union sizes, with one row per member and one column per pivot."""
        sizes = np.diff(self.offsets)
        elements = self.elements[concat_ranges(self.offsets[members], sizes[members])]
        offsets = sizes_to_offsets(sizes[members])
        intersection_sizes = np.zeros((len(members), len(pivots)), np.int64)
        for column, pivot in enumerate(pivots):
            in_pivot = np.zeros(self.universe, bool)
            in_pivot[self.elements[self.offsets[pivot] : self.offsets[pivot + 1]]] = (
                True
            )
            intersection_sizes[:, column] = sums(in_pivot[elements], offsets)
        return (
            intersection_sizes,
            sizes[members, None] + sizes[pivots] - intersection_sizes,
        )


class CellAssignment(NamedTuple):
    """Each member's ``linked`` pivots, its ``home`` cell, and all ``cells`` it is assigned or replicated to."""

    linked: np.ndarray
    home: np.ndarray
    cells: np.ndarray


def assign_cells(
    sets: RaggedSets,
    members: np.ndarray,
    is_resident: np.ndarray,
    pivots: np.ndarray,
    rule: LinkRule,
    has_visitors: bool,
) -> CellAssignment:
    """Assign a region's members to the cells of its pivots. Each assignment is independent of the other members."""
    intersection_sizes, union_sizes = sets.overlaps(
        np.concatenate([pivots, members]), pivots
    )
    pivot_links, linked = np.split(
        100 * intersection_sizes >= rule.min_percent * union_sizes, [len(pivots)]
    )
    distance = (1 - intersection_sizes / union_sizes)[len(pivots) :]
    if rule.spanning and not has_visitors:
        # Sets connected to the first pivot need no comparison with each other, so they continue only as visitors.
        # This avoids an all-pairs comparison within a large cluster of near-duplicates.
        is_resident = is_resident & ~linked[:, pivot_links[0]].any(axis=1)

    cell_ids = np.arange(len(pivots))
    min_distance = distance.min(axis=1, keepdims=True)
    round_robin_rank = (cell_ids - members[:, None]) % len(pivots)
    home = np.where(
        is_resident,
        np.where(distance == min_distance, round_robin_rank, len(pivots)).argmin(
            axis=1
        ),
        NO_CELL,
    )
    # Replicate only from lower- to higher-numbered cells so that each pair is compared once.
    in_window = (
        distance
        <= min_distance + 2 * (1 - rule.min_percent / 100) + _ROUNDING_TOLERANCE
    )
    return CellAssignment(linked, home, in_window & (cell_ids >= home[:, None]))


def find_pivot_links(
    sets: RaggedSets, pivots: np.ndarray, rule: LinkRule
) -> np.ndarray:
    """Return the linked pivot pairs as an array of shape (2, n)."""
    intersection_sizes, union_sizes = sets.overlaps(pivots, pivots)
    return pivots[
        np.stack(
            np.nonzero(
                np.triu(100 * intersection_sizes >= rule.min_percent * union_sizes, 1)
            )
        )
    ]


def join_region(
    sets: RaggedSets, is_resident: np.ndarray, rule: LinkRule
) -> np.ndarray:
    """Return the links of an in-memory region as a (2, n) array of set indices. Pivots are chosen in input order."""
    links = np.concatenate(
        [np.zeros((2, 0), np.int64), *_partition_and_link(sets, is_resident, rule)],
        axis=1,
    )
    return _reduce_to_star_forest(links, len(is_resident)) if rule.spanning else links


def _partition_and_link(
    sets: RaggedSets, is_resident: np.ndarray, rule: LinkRule
) -> Iterator[np.ndarray]:
    regions = [(np.arange(len(is_resident)), is_resident)]
    while regions:
        members, is_resident = regions.pop()
        if len(members) < 2 or not is_resident.any():
            continue
        pivot_indices = np.flatnonzero(is_resident)
        pivot_indices = (
            pivot_indices
            if len(pivot_indices) <= _MAX_LEAF_PIVOTS
            else pivot_indices[:N_PIVOTS]
        )
        pivots, non_pivots = members[pivot_indices], np.delete(members, pivot_indices)
        yield find_pivot_links(sets, pivots, rule)
        if len(non_pivots):
            linked, home, cells = assign_cells(
                sets,
                non_pivots,
                np.delete(is_resident, pivot_indices),
                pivots,
                rule,
                not is_resident.all(),
            )
            rows, columns = np.nonzero(linked)
            yield np.stack([non_pivots[rows], pivots[columns]])
            regions += [
                (non_pivots[in_cell], home[in_cell] == cell)
                for cell, in_cell in enumerate(cells.T)
            ]


def _reduce_to_star_forest(links: np.ndarray, n_sets: int) -> np.ndarray:
    """Reduce the links to one per non-root set, pointing to the lowest index in its connected component."""
    roots = np.arange(n_sets)
    while np.any(roots[links[0]] != roots[links[1]]):
        np.minimum.at(roots, roots[links].max(axis=0), roots[links].min(axis=0))
        while np.any(roots != roots[roots]):
            roots = roots[roots]
    non_roots = np.flatnonzero(roots != np.arange(n_sets))
    return np.stack([non_roots, roots[non_roots]])

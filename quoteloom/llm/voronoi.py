"""Task-local set similarity join using Voronoi partitioning and triangle-inequality pruning.

Jaccard distance (1 - similarity) is a metric. A region consists of *probes*, the sets to find
matches for, and *candidates*, which include every set within the join radius of any probe.
Splitting a region preserves this invariant for each cell, so no match is missed or duplicated.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from quoteloom.llm.hashing import find_runs, spans

MAX_PIVOTS = 16
# Cell id for probes that are not close to any pivot.
OUTER_CELL = -1
# A cell is split recursively only if its size is at most this fraction of its region's.
MAX_SPLIT_RATIO = 0.8

# Margin added to bounds so that floating-point error never determines whether a pair matches.
_TOLERANCE = 1e-9
_LEAF_PAIRS = 1024

Sets = Sequence[np.ndarray]


@dataclass(frozen=True)
class JaccardSpace:
    """Joins non-empty sorted sets whose Jaccard similarity is at least ``threshold``."""

    threshold: Fraction

    @property
    def radius(self) -> float:
        """The maximum distance at which two sets match."""
        return float(1 - self.threshold)

    @property
    def reach(self) -> float:
        """The cell radius around a pivot, small enough to keep its candidates below distance 1."""
        return (1 - self.radius) * 2 / 3

    def choose_pivots(self, sets: Sets) -> list[np.ndarray]:
        """Select pivots by farthest-first traversal, starting from the first set.

        Stops at ``MAX_PIVOTS`` or once the farthest set is within the join radius.

        A pivot need not be a document. For a cluster of similar sets it consists of their majority
        elements, which puts it about half as far from each near-duplicate as they are from one
        another.
        """
        pivots, min_distance = [], np.ones(len(sets))
        while len(pivots) < MAX_PIVOTS and min_distance.max() > self.radius:
            pivot = sets[min_distance.argmax()]
            distance = jaccard_distances(sets, [pivot])[:, 0]
            neighbors = np.flatnonzero(
                (distance <= self.reach) & (distance < min_distance)
            )
            if len(neighbors) > 2 and len(
                centroid := _find_majority_elements(_select_sets(sets, neighbors))
            ):
                pivot = centroid
                distance = np.minimum(
                    distance, jaccard_distances(sets, [centroid])[:, 0]
                )
            pivots.append(pivot)
            min_distance = np.minimum(min_distance, distance)
        return pivots

    def cells(
        self, pivot_distances: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each cell's id, member mask and candidate mask (sets that may match a member).

        If y is within the radius of x, their distances to any pivot differ by at most the radius.
        So the distance from y to x's pivot is at most y's nearest-pivot distance plus two radii,
        and at most ``reach + radius``. Limiting the reach prevents sets that are disjoint from
        every pivot from being replicated to all cells.
        """
        reach = self.reach
        radius = self.radius + _TOLERANCE
        min_distance = pivot_distances.min(axis=1)
        assigned_cell = np.where(
            min_distance <= reach, pivot_distances.argmin(axis=1), OUTER_CELL
        )
        for cell, distance in enumerate(pivot_distances.T):
            candidate_mask = (distance <= min_distance + 2 * radius) & (
                distance <= reach + radius
            )
            yield cell, assigned_cell == cell, candidate_mask
        yield OUTER_CELL, assigned_cell == OUTER_CELL, min_distance > reach - radius

    def in_core(self, pivot_distance: np.ndarray) -> np.ndarray:
        """Return a mask of the sets close enough to a pivot that they must all match each other."""
        return 2 * pivot_distance <= self.radius - _TOLERANCE

    def links(
        self, sets: Sets, probe_mask: np.ndarray, candidate_mask: np.ndarray
    ) -> np.ndarray:
        """Return the boolean probe-by-candidate match matrix. Both masks index into ``sets``."""
        pivot_distances = jaccard_distances(sets, self.choose_pivots(sets))
        matches = np.zeros((probe_mask.sum(), candidate_mask.sum()), bool)
        for cell, in_cell, in_range in self.cells(pivot_distances):
            cell_probes = probe_mask & in_cell
            cell_candidates = candidate_mask & in_range
            num_pairs = np.count_nonzero(cell_probes) * np.count_nonzero(
                cell_candidates
            )
            if not num_pairs:
                continue
            if _LEAF_PAIRS < num_pairs <= MAX_SPLIT_RATIO * matches.size:
                mask = cell_probes | cell_candidates
                cell_matches = self.links(
                    _select_sets(sets, np.flatnonzero(mask)),
                    cell_probes[mask],
                    cell_candidates[mask],
                )
            else:
                cell_matches = self._settle(
                    sets, cell_probes, cell_candidates, pivot_distances[:, cell]
                )
            matches[
                np.ix_(cell_probes[probe_mask], cell_candidates[candidate_mask])
            ] = cell_matches
        return matches

    def _settle(
        self,
        sets: Sets,
        probe_mask: np.ndarray,
        candidate_mask: np.ndarray,
        pivot_distance: np.ndarray,
    ) -> np.ndarray:
        """Accept or prune pairs by pivot distance, then verify the rest with integer arithmetic."""
        probe_distance = pivot_distance[probe_mask, None]
        candidate_distance = pivot_distance[candidate_mask]
        matches = probe_distance + candidate_distance <= self.radius - _TOLERANCE
        unresolved = ~matches & (
            abs(probe_distance - candidate_distance) <= self.radius + _TOLERANCE
        )
        row_mask = unresolved.any(axis=1)
        column_mask = unresolved.any(axis=0)
        if row_mask.any():
            left = _select_sets(sets, np.flatnonzero(probe_mask)[row_mask])
            right = _select_sets(sets, np.flatnonzero(candidate_mask)[column_mask])
            size_sums = _set_sizes(left)[:, None] + _set_sizes(right)
            diff_sizes = _symmetric_difference_sizes(left, right)
            numerator, denominator = self.threshold.as_integer_ratio()
            meets_threshold = denominator * (size_sums - diff_sizes) >= numerator * (
                size_sums + diff_sizes
            )
            matches[np.ix_(row_mask, column_mask)] = meets_threshold
        return matches


def jaccard_distances(sets: Sets, pivots: Sets) -> np.ndarray:
    """Return the Jaccard distance matrix between sets (rows) and pivots (columns)."""
    elements = np.concatenate(sets)
    sizes = _set_sizes(sets)
    columns = []
    for pivot in pivots:
        in_pivot = pivot.take(np.searchsorted(pivot, elements), mode="clip") == elements
        intersection_sizes = np.add.reduceat(
            in_pivot, np.cumsum(sizes) - sizes, dtype=np.int64
        )
        columns.append(
            1 - intersection_sizes / (sizes + len(pivot) - intersection_sizes)
        )
    return np.stack(columns, axis=1)


def _symmetric_difference_sizes(left: Sets, right: Sets) -> np.ndarray:
    """Return the symmetric difference size for every pair of left and right sets.

    XORing all sets with the same elements does not change these sizes. XORing with the majority
    elements leaves only a few elements to compare per near-duplicate.
    """
    majority = _find_majority_elements(right)
    left, right = (
        [np.setxor1d(s, majority, True) for s in side] for side in (left, right)
    )

    elements, sizes = np.concatenate(right), _set_sizes(right)
    order = np.argsort(elements)
    elements, set_ids = elements[order], np.repeat(np.arange(len(right)), sizes)[order]
    rows = []
    for left_set in left:
        starts, ends = (
            np.searchsorted(elements, left_set, side) for side in ("left", "right")
        )
        intersection_sizes = np.bincount(
            set_ids[spans(starts, ends - starts)], minlength=len(right)
        )
        rows.append(len(left_set) + sizes - 2 * intersection_sizes)
    return np.stack(rows)


def _find_majority_elements(sets: Sets) -> np.ndarray:
    """Return the elements that occur in more than half of the sets."""
    elements = np.sort(np.concatenate(sets))
    starts, counts = find_runs(elements)
    return elements[starts[2 * counts > len(sets)]]


def _select_sets(sets: Sets, indices: np.ndarray) -> list[np.ndarray]:
    return [sets[i] for i in indices]


def _set_sizes(sets: Sets) -> np.ndarray:
    return np.fromiter(map(len, sets), np.int64, len(sets))

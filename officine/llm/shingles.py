"""Per-task steps of the Jaccard join: building shingle sets, partitioning them by pivot and self-joining a region."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from officine.llm.tokens import (
    WHITE_SPACE,
    byte_classes,
    combine_hashes,
    sizes_to_offsets,
    concat_ranges,
    tokenise,
)

SAMPLE_SIZE = 16
LEAF_SIZE = 16

_WORDS = byte_classes(set(range(256)) - set(WHITE_SPACE))
# Shingles in at most this many sets are counted pairwise, and the rest by matrix multiplication.
_RARE_SHINGLE_THRESHOLD = 8
_COLUMN_BATCH_SIZE = 2048

ShingleSets = list[np.ndarray]


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Return each text's distinct shingle hashes, sorted. A 7-bit prefix orders longer, hence rarer, shingles first."""
    tokens = tokenise(pc.ascii_lower(texts), _WORDS)
    word_hashes = np.append(tokens.hashes(), np.uint64(0))
    n_words = np.diff(tokens.bounds)
    n_shingles = np.minimum(n_words, np.maximum(n_words - width + 1, 1))
    starts = concat_ranges(tokens.bounds[:-1], n_shingles)
    ends = np.minimum(starts + width, np.repeat(tokens.bounds[1:], n_shingles))
    hashes = word_hashes[starts]
    for step in range(1, width):
        hashes = combine_hashes(
            hashes, word_hashes[np.where(starts + step < ends, starts + step, -1)]
        )
    byte_offsets = sizes_to_offsets(tokens.ends - tokens.starts)
    keys = np.maximum(127 - byte_offsets[ends] + byte_offsets[starts], 0) << 56 | (
        hashes >> 8
    ).view(np.int64)
    sorted_keys = (
        np.sort(keys[lo:hi])
        for lo, hi in pairwise(sizes_to_offsets(n_shingles).tolist())
    )
    return [
        shingles[np.append(shingles[:1] >= 0, shingles[1:] != shingles[:-1])]
        for shingles in sorted_keys
    ]


def get_set_sizes(sets: ShingleSets) -> np.ndarray:
    return np.fromiter(map(len, sets), np.int64, len(sets))


def pairwise_intersection_sizes(sets: ShingleSets) -> np.ndarray:
    """Return the dense matrix of pairwise intersection sizes. Callers must bound the number of sets."""
    n, sizes = len(sets), get_set_sizes(sets)
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    set_ids = np.repeat(np.arange(n), sizes)[order]
    columns = np.cumsum(np.diff(shingles[order], prepend=-1) != 0)
    is_common = np.bincount(columns)[columns] > _RARE_SHINGLE_THRESHOLD

    intersection = np.zeros(n * n, np.int64)
    rare_idx = np.flatnonzero(~is_common)
    for offset in range(1, min(n, _RARE_SHINGLE_THRESHOLD)):
        rare_idx = rare_idx[rare_idx + offset < len(columns)]
        rare_idx = rare_idx[columns[rare_idx] == columns[rare_idx + offset]]
        np.add.at(intersection, set_ids[rare_idx] * n + set_ids[rare_idx + offset], 1)
    intersection = intersection.reshape(n, n)
    intersection = intersection + intersection.T

    set_ids = set_ids[is_common]
    columns = np.cumsum(np.diff(columns[is_common], prepend=-1) != 0) - 1
    batch_starts = np.flatnonzero(np.diff(columns // _COLUMN_BATCH_SIZE, prepend=-1))
    for lo, hi in pairwise([*batch_starts.tolist(), len(columns)]):
        incidence = np.zeros((n, columns[hi - 1] - columns[lo] + 1), np.float32)
        incidence[set_ids[lo:hi], columns[lo:hi] - columns[lo]] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersection, sizes)
    return intersection


@dataclass(frozen=True)
class JaccardSpace:
    """Non-empty sets under Jaccard distance. Two sets are linked if their similarity is at least `threshold`."""

    threshold: Fraction

    @property
    def radius(self) -> float:
        """The maximum distance between linked sets, plus a margin so that rounding cannot narrow a window."""
        return float(1 - self.threshold) + 1e-9

    def linked(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        return (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )

    def shingle_window(self, sorted_shingles: np.ndarray) -> np.ndarray:
        """Return a set's prefix for prefix filtering: the single-shingle pivots whose regions may hold its matches.

        A set is equidistant from all its own shingles. The minimum overlap guarantees that any matching set shares
        at least `spare_pivots` + 1 shingles of this prefix, all of which are also in the matching set's prefix.
        """
        size = len(sorted_shingles)
        return sorted_shingles[
            : size - self._least_overlap(size) + self._widening(size) + 1
        ]

    def spare_pivots(self, sizes: np.ndarray) -> np.ndarray:
        """Return how many of its prefix regions a set can skip, provided all sets skip the largest ones."""
        return self._widening(self._least_overlap(sizes))

    def _least_overlap(self, sizes):
        return -(-sizes * self.threshold.numerator // self.threshold.denominator)

    def _widening(self, sizes):
        return np.clip(
            self._least_overlap(sizes) - 1, 0, np.int64(sizes * self.radius / 2) + 4
        )

    def choose_pivots(self, sample: ShingleSets) -> list[int]:
        """Return the indices of a sample's most central sets, spaced so no window overlaps another pivot's region."""
        intersection = pairwise_intersection_sizes(sample)
        sizes = get_set_sizes(sample)
        distances = 1 - intersection / (sizes[:, None] + sizes - intersection)
        pivots = []
        for candidate in np.argsort(distances.sum(axis=1), kind="stable").tolist():
            if (distances[candidate, pivots] > 3 * self.radius).all():
                pivots.append(candidate)
        return pivots

    def voronoi(
        self, sets: ShingleSets, pivots: ShingleSets
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's assigned pivot and a mask of the pivots whose region or window contains the set.

        A region extends one radius from its pivot, and sets outside every region are assigned -1. By the triangle
        inequality, any set linked to a member of a region is within two radii of that region's pivot.
        """
        shingles = np.concatenate(sets)
        sizes = get_set_sizes(sets)
        pivot_masks = (pd.Index(pivot).get_indexer(shingles) >= 0 for pivot in pivots)
        intersection = np.column_stack(
            [
                np.add.reduceat(mask, sizes_to_offsets(sizes)[:-1], dtype=np.int64)
                for mask in pivot_masks
            ]
        )
        union = sizes[:, None] + get_set_sizes(pivots) - intersection
        distances = 1 - intersection / union
        assignments = np.where(
            self.linked(intersection, union).any(axis=1), distances.argmin(axis=1), -1
        )
        return assignments, distances <= 2 * self.radius

    def join(self, sets: ShingleSets) -> np.ndarray:
        """Return the pairwise similarity matrix for one task's region, with 0 for pairs below the threshold.

        The region is recursively partitioned around pivots as long as that reduces the number of comparisons.
        """
        similarity = np.zeros((len(sets), len(sets)))
        regions = [np.arange(len(sets))]
        while regions:
            members = regions.pop()
            region_sets = [sets[member] for member in members]
            if len(region_sets) > LEAF_SIZE:
                sample = region_sets[:: len(region_sets) // SAMPLE_SIZE][:SAMPLE_SIZE]
                assignments, in_window = self.voronoi(
                    region_sets, [sample[pivot] for pivot in self.choose_pivots(sample)]
                )
                subregions = [members[mask] for mask in (*in_window.T, assignments < 0)]
                if (
                    sum(len(subregion) ** 2 for subregion in subregions)
                    < 0.75 * len(region_sets) ** 2
                ):
                    regions += [
                        subregion for subregion in subregions if len(subregion) > 1
                    ]
                    continue
            intersection = pairwise_intersection_sizes(region_sets)
            sizes = get_set_sizes(region_sets)
            union = sizes[:, None] + sizes - intersection
            similarity[np.ix_(members, members)] = np.where(
                self.linked(intersection, union), intersection / union, 0
            )
        return similarity


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the smallest node index in its connected component."""
    labels = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if labels[node] < 0 else []
        while len(frontier):
            labels[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels

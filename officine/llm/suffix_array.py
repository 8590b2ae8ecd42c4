"""Task-level routines for repeated substring detection: text fragmentation and suffix array traversal."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

from officine.llm.tokens import (
    combine_hashes,
    uint64_windows,
    keep_low_bytes,
    sizes_to_offsets,
    concat_ranges,
    mix64,
)

# Sentinel for a preceding byte that is missing (at the start of a fragment) or differs between suffixes.
DIVERSE = -1
_COMPARE_BATCH_SIZE = 128


def _reduce_sliding_windows(
    combine, values: np.ndarray, current_width: int, target_width: int
) -> np.ndarray:
    """Extend sliding-window aggregates from `current_width` to `target_width` by repeated doubling."""
    while current_width < target_width:
        step = min(current_width, target_width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def _combine_rolling_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = first >> 29
    mixed ^= first
    mixed *= np.uint64(0x9E3779B97F4A7C15)
    mixed += second
    return mixed


def split_into_fragments(
    data: bytes, offsets: np.ndarray, window_size: int, n_kmers: int
) -> tuple[np.ndarray, ...]:
    """Split concatenated texts, each at least `window_size` bytes long, into overlapping fragments.

    A window's minimizer is the lowest hash of its `n_kmers` k-mers, so equal windows have equal minimizers.
    A fragment is a run of at most `n_kmers` windows sharing a minimizer, and each window belongs to exactly one.
    Returns each fragment's start, size and minimizer, and whether that minimizer is known to occur more than once.
    """
    k = window_size - n_kmers + 1
    hashes = _reduce_sliding_windows(
        _combine_rolling_hashes, mix64(keep_low_bytes(uint64_windows(data), k)), 8, k
    )[: len(data) - k + 1]
    minimizers = _reduce_sliding_windows(np.minimum, hashes, 1, n_kmers)
    is_minimizer = hashes == _reduce_sliding_windows(
        np.maximum, np.pad(minimizers, n_kmers - 1), 1, n_kmers
    )
    selected = np.sort(hashes[is_minimizer])

    window_ends = offsets[1:] - window_size + 1
    is_boundary = np.ones(len(minimizers) + 1, bool)
    is_boundary[1:-1] = minimizers[1:] != minimizers[:-1]
    is_boundary[offsets[:-1]] = is_boundary[window_ends] = True
    boundaries = np.flatnonzero(is_boundary)
    is_within_text = (
        boundaries[:-1]
        < window_ends[np.searchsorted(offsets, boundaries[:-1], "right") - 1]
    )
    run_starts = boundaries[:-1][is_within_text]
    run_ends = boundaries[1:][is_within_text]

    n_fragments = -((run_starts - run_ends) // n_kmers)
    starts = np.repeat(run_starts, n_fragments) + n_kmers * concat_ranges(
        np.zeros_like(n_fragments), n_fragments
    )
    sizes = (
        np.minimum(n_kmers, np.repeat(run_ends, n_fragments) - starts) + window_size - 1
    )
    is_repeated = np.isin(
        minimizers[starts], selected[1:][selected[1:] == selected[:-1]]
    )
    return starts, sizes, minimizers[starts].view(np.int64), is_repeated


class EnhancedSuffixArray:
    """A suffix array over fragments, with its longest common prefix (LCP) array and each suffix's preceding byte.

    Suffix `i` starts at `offset[i]` in `fragment[i]`. Only entries that can contain a maximal repeat of at least
    `min_length` bytes are retained. A fragment flagged as `repeated` is inserted twice, so it is itself a repeat.
    """

    def __init__(self, fragments: list[bytes], repeated: np.ndarray, min_length: int):
        data = b"".join(fragments)
        bounds = sizes_to_offsets(np.fromiter(map(len, fragments), np.int64))
        suffix_counts = np.diff(bounds) - min_length + 1
        starts = np.concatenate(
            [concat_ranges(bounds[:-1], suffix_counts), bounds[:-1][repeated]]
        )

        # Prune suffixes with a unique short prefix in one radix pass. They are leaves near the suffix tree's root.
        packed_bytes = keep_low_bytes(uint64_windows(data), min_length)
        radix_keys = combine_hashes(
            packed_bytes[starts], packed_bytes[starts + max(min_length - 8, 0)]
        )
        starts = starts[pd.Index(radix_keys).duplicated(keep=False)]
        fragment_ids = np.searchsorted(bounds, starts, "right") - 1
        suffixes = [
            data[start:end]
            for start, end in zip(starts.tolist(), bounds[fragment_ids + 1].tolist())
        ]
        order = np.array(
            sorted(range(len(suffixes)), key=suffixes.__getitem__), np.int64
        )
        starts, fragment_ids = starts[order], fragment_ids[order]

        byte_values = np.frombuffer(data + bytes(_COMPARE_BATCH_SIZE), np.uint8)
        lcp = _compute_lcp_array(byte_values, starts, bounds[fragment_ids + 1] - starts)
        lcp[lcp < min_length] = 0
        prev_bytes = np.where(
            starts == bounds[fragment_ids],
            DIVERSE,
            byte_values[starts - 1].astype(np.int64),
        )

        # Prune subtrees whose suffixes all have the same preceding byte, as they contain no maximal repeat.
        subtree_ids = np.cumsum(lcp == 0)
        is_left_diverse = (lcp > 0) & (
            (prev_bytes != np.roll(prev_bytes, 1)) | (prev_bytes == DIVERSE)
        )
        keep_mask = np.isin(subtree_ids, subtree_ids[is_left_diverse])
        self.fragment = fragment_ids[keep_mask]
        self.offset = (starts - bounds[fragment_ids])[keep_mask]
        self._common = lcp[keep_mask]
        self._before = prev_bytes[keep_mask]

    def maximal_repeats(self) -> Iterator[tuple[int, slice]]:
        """Yield each maximal repeat's length and the suffix array slice covering all its occurrences."""
        return find_maximal_intervals(self._common.tolist(), self._before.tolist())


def find_maximal_intervals(
    lcp: list[int], prev_bytes: list[int]
) -> Iterator[tuple[int, slice]]:
    """Yield each maximal repeat's length and interval, given the LCP array and each suffix's preceding byte.

    Traverses the LCP interval tree bottom-up in one pass using a stack (Abouelhoda, Kurtz and Ohlebusch, 2004).
    Every interval is right-maximal, and is also left-maximal if its suffixes have different preceding bytes.
    """
    stack = [[0, 0, DIVERSE]]
    for last, (depth, byte) in enumerate(zip([*lcp[1:], 0], prev_bytes)):
        first = last
        while depth < stack[-1][0]:
            length, first, interval_byte = stack.pop()
            byte = byte if byte == interval_byte else DIVERSE
            if byte == DIVERSE:
                yield length, slice(first, last + 1)
        if depth > stack[-1][0]:
            stack.append([depth, first, byte])
        elif stack[-1][2] != byte:
            stack[-1][2] = DIVERSE


def summarise_block(
    lcp: list[int], prev_bytes: list[int]
) -> Iterator[tuple[int, int, int]]:
    """Compress a block of sorted suffixes into the runs needed to resolve LCP intervals that span blocks.

    Such an interval can end only where the LCP reaches a new running minimum from either end of the block. Yields
    each run's first and last suffix index and its shared preceding byte, or `DIVERSE` if there is none.
    """
    inner_lcp = np.array(lcp[1:], np.int64)
    is_new_min = [
        np.diff(np.minimum.accumulate(scan), prepend=np.inf) < 0
        for scan in (inner_lcp, inner_lcp[::-1])
    ]
    for start, end in pairwise(
        [
            0,
            *(np.flatnonzero(is_new_min[0] | is_new_min[1][::-1]) + 1).tolist(),
            len(lcp),
        ]
    ):
        yield start, end - 1, (
            prev_bytes[start] if len(set(prev_bytes[start:end])) == 1 else DIVERSE
        )


def common_prefix(one: bytes, other: bytes) -> int:
    size = min(len(one), len(other))
    return int(
        np.append(
            np.frombuffer(one, np.uint8, size) != np.frombuffer(other, np.uint8, size),
            True,
        ).argmax()
    )


def _compute_lcp_array(
    byte_values: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return the length in bytes of the longest common prefix of each suffix and its predecessor."""
    blocks = sliding_window_view(byte_values, _COMPARE_BATCH_SIZE)
    max_lcp = np.minimum(sizes, np.roll(sizes, 1))
    lcp = np.zeros(len(starts), np.int64)
    active = np.arange(1, len(starts))
    while len(active):
        mismatches = (
            blocks[starts[active] + lcp[active]]
            != blocks[starts[active - 1] + lcp[active]]
        )
        has_mismatch = mismatches.any(axis=1)
        lcp[active] += np.where(
            has_mismatch, mismatches.argmax(axis=1), _COMPARE_BATCH_SIZE
        )
        active = active[~has_mismatch & (lcp[active] < max_lcp[active])]
    return np.minimum(lcp, max_lcp)

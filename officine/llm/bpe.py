"""Byte-level BPE as a tree reduction over a monoid.

The encodings of byte strings form a monoid: the empty encoding is the identity, and a join combines the encodings
of two strings into that of their concatenation. So a string is encoded by encoding its halves and joining them.

A join only examines the boundary between the halves. Merging is local, so a token sequence is a valid encoding if
and only if every adjacent pair is. If re-encoding a window around the boundary leaves the window's first and last
tokens unchanged, every adjacent pair comes from a valid encoding, and no token outside the window can change.

The trees of all distinct words in a slice are reduced together, level by level, with vectorised operations.
"""

from __future__ import annotations

import heapq
import re
import sys
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from officine.llm.tasks import add_computed_columns
from officine.llm.tokens import (
    list_array,
    sizes_to_offsets,
    concat_ranges,
    concat_text_bytes,
)
from officine.llm.vocabulary import read_pieces

# The pre-tokenisation pattern that the public byte-level rank files were built with. No token spans two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")
_SPACE = 1

LEAF_BYTES = 4
LEAF_TOKENS = 1024
SLICE_BYTES = 2 << 20
# Windows up to this size use the vectorised merge. A longer one would take as many array passes as it has bytes.
SHORT_WINDOW = 64

# An encoding is stored as one cell per byte: token id * _CELL + the byte's offset within that token.
_CELL = 1 << 32
_NO_MERGE = 2**31 - 1


@cache
def _character_classes() -> bytes:
    """Return each code point's class in the split pattern: whitespace (1), letter (2), number (3) or other (0)."""
    characters = pa.array(
        list(
            np.arange(sys.maxunicode + 1, dtype="<u4")
            .tobytes()
            .decode("utf-32-le", "replace")
        )
    )
    is_space = pc.match_substring_regex(characters, r"[\t-\r\x{85}\pZ]")
    masks = is_space, pc.utf8_is_alpha(characters), pc.utf8_is_numeric(characters)
    return (
        np.select([mask.to_numpy(False) for mask in masks], [1, 2, 3])
        .astype(np.uint8)
        .tobytes()
    )


def _find_match_offsets(
    data: bytes, offsets: np.ndarray, class_table: bytes
) -> np.ndarray:
    """Return the start offsets of `SPLIT_PATTERN` matches in concatenated texts, followed by the total length."""
    byte_values = np.frombuffer(data, np.uint8)
    classes = np.frombuffer(data.translate(class_table[:256]), np.uint8).copy()
    non_ascii = np.flatnonzero(byte_values > 127)
    code_points = np.frombuffer(
        byte_values[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    classes[non_ascii] = np.frombuffer(class_table, np.uint8)[code_points][
        np.cumsum(byte_values[non_ascii] >= 0xC0) - 1
    ]

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[offsets] = False
    # Split off the last character of a whitespace run. If it is a plain space, it belongs to the next match.
    last_space = np.flatnonzero(is_boundary[1:] & (classes == _SPACE))
    is_boundary[last_space + 1] = byte_values[last_space] != ord(" ")
    for _ in range(2):
        last_space -= byte_values[last_space] & 0xC0 == 0x80
    is_boundary[last_space] = is_boundary[offsets] = True

    apostrophes = np.flatnonzero(is_boundary[:-1] & (byte_values == ord("'")))
    for start, text_end in zip(
        apostrophes.tolist(),
        offsets[np.searchsorted(offsets, apostrophes, "right")].tolist(),
    ):
        if contraction := _CONTRACTION.match(data, start, text_end):
            is_boundary[start + 1], is_boundary[contraction.end()] = False, True
    return np.flatnonzero(is_boundary)


class BpeCodec:
    """BPE encoder and decoder for one vocabulary. A piece's rank is both its token id and its merge priority."""

    def __init__(self, pieces: list[bytes]):
        self._piece_array = pa.array(pieces, pa.large_binary())
        self._lengths = np.fromiter(map(len, pieces), np.int64)
        self._ranks = {piece: rank for rank, piece in enumerate(pieces) if piece}
        self._classes = _character_classes()
        self._byte_ids = np.array([self._ranks[bytes([byte])] for byte in range(256)])
        merges = {
            self._ranks[piece[:split]] * len(pieces) + self._ranks[piece[split:]]: rank
            for piece, rank in self._ranks.items()
            for split in range(1, len(piece))
            if piece[:split] in self._ranks and piece[split:] in self._ranks
        }
        self._pairs = pd.Index(np.fromiter(merges, np.int64))
        self._merged = np.array([*merges.values(), _NO_MERGE])

    def merge(self, data: bytes) -> list[int]:
        """Encode one window by repeatedly merging the adjacent pair with the lowest rank, leftmost first."""
        get_rank, size = self._ranks.get, len(data)
        token_ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        heap = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(data[i : i + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = token_ends[start]
            if not 0 < middle < end or token_ends[middle] != end:
                continue
            token_ends[start], token_ends[middle], prev_starts[end] = end, 0, start
            if start and (rank := get_rank(data[prev_starts[start] : end])) is not None:
                heapq.heappush(heap, (rank, prev_starts[start], end))
            if (
                end < size
                and (rank := get_rank(data[start : token_ends[end]])) is not None
            ):
                heapq.heappush(heap, (rank, start, token_ends[end]))
        return [
            get_rank(data[start:end]) for start, end in enumerate(token_ends) if end
        ]

    def _merge_side_by_side(
        self, data: bytes, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Run a vectorised `merge` over many windows. Return each token's id at its first byte, and -1 elsewhere."""
        tokens = np.full(len(data), -1)
        positions = concat_ranges(starts, sizes)
        tokens[positions] = self._byte_ids[np.frombuffer(data, np.uint8)[positions]]
        while len(sizes):
            ids = tokens[positions]
            bounds = sizes_to_offsets(sizes)
            ranks = self._merged[
                self._pairs.get_indexer(ids * len(self._lengths) + np.roll(ids, -1))
            ]
            ranks[bounds[1:] - 1] = _NO_MERGE
            min_ranks, pair_idx = np.divmod(
                np.minimum.reduceat(
                    ranks * _CELL + np.arange(len(positions)), bounds[:-1]
                ),
                _CELL,
            )
            can_merge = min_ranks < _NO_MERGE
            pair_idx = pair_idx[can_merge]
            is_active = np.repeat(can_merge, sizes)
            (
                tokens[positions[pair_idx]],
                tokens[positions[pair_idx + 1]],
                is_active[pair_idx + 1],
            ) = (min_ranks[can_merge], -1, False)
            positions = positions[is_active]
            sizes = sizes[can_merge] - 1
        return tokens

    def _encode_windows(
        self, data: bytes, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode each distinct window independently. Return the cells and each input window's offset into them."""
        sizes = ends - starts
        contents = np.frombuffer(data, np.uint8)[concat_ranges(starts, sizes)]
        windows = _binary_array(contents, sizes_to_offsets(sizes)).dictionary_encode()
        distinct_data, offsets = concat_text_bytes(windows.dictionary)
        is_short = np.diff(offsets) <= SHORT_WINDOW
        tokens = self._merge_side_by_side(
            distinct_data, offsets[:-1][is_short], np.diff(offsets)[is_short]
        )
        for start, end in zip(offsets[:-1][~is_short], offsets[1:][~is_short]):
            ids = self.merge(distinct_data[start:end])
            tokens[start : start + len(ids)] = ids
        ids = tokens[tokens >= 0]
        return (
            concat_ranges(ids * _CELL, self._lengths[ids]),
            offsets[windows.indices.to_numpy()],
        )

    def _reduce(
        self, data: bytes, cells: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> None:
        """Encode disjoint strings into `cells`: leaves directly, and longer strings by joining their encoded halves."""
        sizes = ends - starts
        is_leaf = sizes <= LEAF_BYTES
        leaf_cells, offsets = self._encode_windows(data, starts[is_leaf], ends[is_leaf])
        cells[concat_ranges(starts[is_leaf], sizes[is_leaf])] = leaf_cells[
            concat_ranges(offsets, sizes[is_leaf])
        ]
        if not is_leaf.all():
            starts, ends = starts[~is_leaf], ends[~is_leaf]
            splits = (starts + ends) // 2
            self._reduce(
                data,
                cells,
                np.concatenate([starts, splits]),
                np.concatenate([splits, ends]),
            )
            self._join(data, cells, starts, splits, ends)

    def _join(
        self,
        data: bytes,
        cells: np.ndarray,
        starts: np.ndarray,
        splits: np.ndarray,
        ends: np.ndarray,
    ) -> None:
        """Join adjacent encodings (the monoid operation) by re-encoding a window around each split point.

        The window covers whole tokens, and doubles on each side until the outermost token on that side is stable.
        """
        lookbehind, lookahead = np.ones_like(splits), np.ones_like(splits)
        while len(splits):
            low = np.maximum(splits - lookbehind, starts)
            high = np.minimum(splits + lookahead, ends) - 1
            low = low - cells[low] % _CELL
            high = high - cells[high] % _CELL + self._lengths[cells[high] // _CELL]
            new_cells, offsets = self._encode_windows(data, low, high)
            left_stable = (new_cells[offsets] == cells[low]) | (low == starts)
            right_stable = (new_cells[offsets + high - low - 1] == cells[high - 1]) | (
                high == ends
            )
            done = left_stable & right_stable
            cells[concat_ranges(low[done], (high - low)[done])] = new_cells[
                concat_ranges(offsets[done], (high - low)[done])
            ]
            lookbehind, lookahead = (splits - low) * (2 - left_stable), (
                high - splits
            ) * (2 - right_stable)
            starts, splits, ends, lookbehind, lookahead = (
                array[~done] for array in (starts, splits, ends, lookbehind, lookahead)
            )

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Return the token ids of pre-tokenised byte strings. A word in the vocabulary encodes to a single token."""
        data, offsets = concat_text_bytes(words)
        starts = offsets[:-1]
        ends = offsets[1:]
        cells = np.ones(len(data), np.int64)
        vocab_ids = (
            pc.fill_null(pc.index_in(words, self._piece_array), -1)
            .to_numpy()
            .astype(np.int64)
        )
        cells[starts[vocab_ids >= 0]] = vocab_ids[vocab_ids >= 0] * _CELL
        self._reduce(data, cells, starts[vocab_ids < 0], ends[vocab_ids < 0])
        token_starts = np.flatnonzero(cells % _CELL == 0)
        return list_array(
            np.searchsorted(token_starts, offsets),
            (cells[token_starts] // _CELL).astype(np.int32),
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text. Matches of the split pattern are encoded separately and concatenated."""
        data, offsets = concat_text_bytes(texts)
        match_offsets = _find_match_offsets(data, offsets, self._classes)
        matches = _binary_array(data, match_offsets).dictionary_encode()
        ids = self.encode_words(matches.dictionary).take(matches.indices)
        return list_array(
            ids.offsets.to_numpy()[np.searchsorted(match_offsets, offsets)], ids.values
        )

    def decode(self, ids: pa.Array) -> list[bytes]:
        """Decode each list of token ids to bytes. An out-of-vocabulary id raises an error."""
        token_bytes, offsets = concat_text_bytes(self._piece_array.take(ids.flatten()))

        def concatenate(start: int, end: int) -> bytes:
            if end - start <= LEAF_TOKENS:
                return token_bytes[offsets[start] : offsets[end]]
            middle = (start + end) // 2
            return concatenate(start, middle) + concatenate(middle, end)

        bounds = sizes_to_offsets(
            pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
        ).tolist()
        return list(map(concatenate, bounds, bounds[1:]))


def _binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def encode_texts(
    docs: DataFrame, rank_file: str, text_col: str = "text", round_trip: bool = False
) -> DataFrame:
    """Add `token_ids` and `n_tokens` for each full text. With `round_trip`, also add the `decoded` bytes.

    There are no special tokens. Null and empty texts have no ids, and long words are never truncated. Rows are
    encoded independently, so duplicates are preserved and an empty input gives an empty output. Other columns pass
    through, including nulls, unless an output column of the same name replaces them.
    """
    codec = docs.sparkSession.sparkContext.broadcast(BpeCodec(read_pieces(rank_file)))

    def encode(texts):
        ids = codec.value.encode(texts)
        return [
            ids,
            ids.value_lengths(),
            *([codec.value.decode(ids)] if round_trip else []),
        ]

    schema = "token_ids array<int>, n_tokens long" + (
        ", decoded binary" if round_trip else ""
    )
    return add_computed_columns(docs, text_col, encode, schema, SLICE_BYTES)


def decode_ids(df: DataFrame, rank_file: str, ids_col: str = "token_ids") -> DataFrame:
    """Add a `decoded` column with the bytes of each list of token ids. Null lists and null ids decode to empty bytes.

    The result is binary, because a partial token sequence may end in the middle of a character.
    """
    codec = df.sparkSession.sparkContext.broadcast(BpeCodec(read_pieces(rank_file)))

    def decode(id_lists):
        return [codec.value.decode(id_lists)]

    return add_computed_columns(df, ids_col, decode, "decoded binary")

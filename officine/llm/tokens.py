"""Vectorised tokenisation and token hashing over the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

import string
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITE_SPACE = string.whitespace.encode()
# Bytes above 127 belong to non-ASCII characters, which are treated as letters.
LETTERS = string.ascii_letters.encode() + bytes(range(128, 256))
DIGITS = string.digits.encode()
PUNCTUATION = string.punctuation.encode()

# Longer tokens are hashed individually, because they are rare and would need many vectorised passes.
_SHORT_TOKEN = 48
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def byte_classes(*classes: Iterable[int]) -> bytes:
    """Build a lookup table for `tokenise`. Tokens are runs of same-class bytes; unclassified bytes are delimiters."""
    table = bytearray(256)
    for class_id, members in enumerate(classes, 1):
        for byte in members:
            table[byte] = class_id
    return bytes(table)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return mix64(first * np.uint64(0x9E3779B97F4A7C15) + second)


def concat_text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated texts and their offsets, ending with the total length. Nulls are treated as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def uint64_windows(data: bytes) -> np.ndarray:
    """Return the 8-byte window at each offset as a little-endian uint64, zero-padded past the end of `data`."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def keep_low_bytes(values: np.ndarray, n_bytes: np.ndarray | int) -> np.ndarray:
    """Mask each value from `uint64_windows` to at most `n_bytes` low-order bytes."""
    return values & _LOW_BYTES[np.minimum(n_bytes, 8)]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive items, followed by their total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


@dataclass(frozen=True)
class Tokens:
    """Tokens stored as byte ranges of `data`. Text `i` has the token indices `[bounds[i], bounds[i + 1])`."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def rows(self) -> np.ndarray:
        """Return the row index of each token's source text."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def spellings(self, indices: np.ndarray) -> list[bytes]:
        return [
            self.data[start:end]
            for start, end in zip(
                self.starts[indices].tolist(), self.ends[indices].tolist()
            )
        ]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token's full contents."""
        windows = uint64_windows(self.data)
        sizes = self.ends - self.starts
        hashes = combine_hashes(
            sizes.astype(np.uint64), keep_low_bytes(windows[self.starts], sizes)
        )
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _SHORT_TOKEN, 8):
            remaining = sizes[pending] - offset
            hashes[pending] = combine_hashes(
                hashes[pending],
                keep_low_bytes(windows[self.starts[pending] + offset], remaining),
            )
            pending = pending[remaining > 8]
        hashes[pending] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.spellings(pending)), np.uint64
        )
        return hashes

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Dictionary-encode the tokens, returning one token index per distinct value and each token's code."""
        codes, unique_hashes = pd.factorize(self.hashes())
        unique_indices = np.empty(len(unique_hashes), np.int64)
        unique_indices[codes] = np.arange(len(codes))
        return unique_indices, codes


def tokenise(texts: pa.Array, class_table: bytes) -> Tokens:
    """Tokenise each text in full, using a lookup table built by `byte_classes`."""
    data, offsets = concat_text_bytes(texts)
    class_ids = np.frombuffer(data.translate(class_table), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_runs = np.flatnonzero(class_ids[boundaries[:-1]])
    starts = boundaries[token_runs]
    return Tokens(
        data, starts, boundaries[token_runs + 1], np.searchsorted(starts, offsets)
    )

"""Utilities for loading public tokenizer vocabularies."""

from __future__ import annotations

import base64
import os

ENCODING_RANKS = "byte_bpe_50k.tiktoken"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def vocabulary_path(file_name: str, folder: str | None = None) -> str:
    """Return the path to `file_name` in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"set TOKENIZER_DIR to the folder that holds {file_name}, or pass that folder"
        )
    return os.path.join(folder, file_name)


def read_pieces(path: str) -> list[bytes]:
    """Read a BPE rank file into a list of tokens indexed by rank. Each line has a base64 token and its rank."""
    with open(path, "rb") as lines:
        by_rank = {
            int(rank): base64.b64decode(token)
            for token, rank in map(bytes.split, filter(bytes.strip, lines))
        }
    tokens = [by_rank.get(rank, b"") for rank in range(max(by_rank, default=-1) + 1)]
    if len({token for token in tokens if len(token) == 1}) < 256:
        raise ValueError(
            f"{path} is not a byte-level vocabulary: some single bytes have no rank"
        )
    return tokens

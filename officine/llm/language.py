"""Language identification with unigram models that marginalise over all segmentations.

All languages share one public byte-level vocabulary of subword pieces, and each has its own piece probabilities.
The likelihood of a text is the sum over all of its segmentations, computed with the forward algorithm. Pieces never
cross word boundaries, so the sum factorises over words and each distinct word in a batch slice is scored once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from officine.llm.columns import sample_per_label
from officine.llm.tasks import (
    add_computed_columns,
    map_partitions,
    slice_bounds,
    slice_batches,
)
from officine.llm.tokens import (
    LETTERS,
    Tokens,
    byte_classes,
    sizes_to_offsets,
    concat_ranges,
    tokenise,
)
from officine.llm.vocabulary import read_pieces
from officine.sources.scratch import ScratchTable

UNDETERMINED = "und"
MAX_EXAMPLES = 2000
MAX_LANGUAGES = 500
# Longer runs of letters are split into several words to bound the lattice depth. No bytes are dropped.
WORD_BYTES = 256
# Interpolation weight of the pooled distribution over all languages, which smooths pieces unseen in a language.
BACKOFF = 0.02
SLICE_BYTES = 4 << 20
# Size budget for one lattice, in positions times languages.
LATTICE_CELLS = 1 << 19

_LETTERS = byte_classes(LETTERS)


class PieceTrie:
    """Trie that matches all vocabulary pieces at every position. Transition `i` leads to node `i + 1`; the root is 0."""

    def __init__(self, pieces: list[bytes]):
        self.n_pieces = len(pieces)
        transitions, terminal_nodes = {}, []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = transitions.setdefault(256 * node + byte, len(transitions) + 1)
            terminal_nodes.append(node)
        self._steps = pd.Index(np.fromiter(transitions, np.int64))
        self._piece_at = np.full(len(transitions) + 1, -1)
        self._piece_at[terminal_nodes] = np.arange(len(pieces))

    def matches(self, data: np.ndarray, max_lengths: np.ndarray) -> list[np.ndarray]:
        """Return the position, length and id of each piece in `data`, limited to `max_lengths` at each position."""
        results = []
        positions = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        length = 0
        while len(positions):
            nodes = self._steps.get_indexer(256 * nodes + data[positions + length]) + 1
            length += 1
            is_match = (nodes > 0) & (self._piece_at[nodes] >= 0)
            results.append(
                (
                    positions[is_match],
                    np.full(is_match.sum(), length),
                    self._piece_at[nodes[is_match]],
                )
            )
            can_extend = (nodes > 0) & (max_lengths[positions] > length)
            positions = positions[can_extend]
            nodes = nodes[can_extend]
        return [np.concatenate(column) for column in zip(*results)]


class Lattice:
    """Segmentation lattice for a batch of space-prefixed words. Nodes are byte boundaries and arcs are pieces."""

    def __init__(self, trie: PieceTrie, tokens: Tokens, words: np.ndarray):
        sizes = tokens.ends[words] - tokens.starts[words] + 1
        offsets = sizes_to_offsets(sizes)
        data = np.frombuffer(tokens.data, np.uint8)[
            concat_ranges(tokens.starts[words] - 1, sizes)
        ]
        data[offsets[:-1]] = ord(" ")
        byte_to_word = np.repeat(np.arange(len(words)), sizes)
        positions, lengths, self._pieces = trie.matches(
            data, offsets[byte_to_word + 1] - np.arange(len(data))
        )
        self._words = byte_to_word[positions]
        self._sources = positions + self._words
        self._targets = self._sources + lengths
        self._firsts = offsets[:-1] + np.arange(len(words))
        self._lasts = self._firsts + sizes

    def _sweep(
        self,
        sources: np.ndarray,
        targets: np.ndarray,
        depths: np.ndarray,
        log_probs: np.ndarray,
    ) -> np.ndarray:
        """Compute the log-sum-exp over all paths into each node, one depth at a time, vectorised across words."""
        order = np.argsort(depths * (self._lasts[-1] + 1) + targets, kind="stable")
        sources = sources[order]
        targets = targets[order]
        pieces = self._pieces[order]
        node_scores = np.zeros((self._lasts[-1] + 1, *log_probs.shape[1:]))
        for start, end in pairwise(np.cumsum(np.bincount(depths)).tolist()):
            group_starts = np.flatnonzero(np.diff(targets[start:end], prepend=-1))
            path_scores = node_scores.take(sources[start:end], 0) + log_probs.take(
                pieces[start:end], 0
            )
            node_scores[targets[start + group_starts]] = np.logaddexp.reduceat(
                path_scores, group_starts
            )
        return node_scores

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        return self._sweep(
            self._sources,
            self._targets,
            self._targets - self._firsts[self._words],
            log_probs,
        )

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return log-likelihoods of shape (words, languages), given `log_probs` of shape (pieces, languages)."""
        return self._forward(log_probs)[self._lasts]

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute one language's expected piece counts with forward-backward, weighted by `word_counts`."""
        log_alpha = self._forward(log_probs)
        log_beta = self._sweep(
            self._targets,
            self._sources,
            self._lasts[self._words] - self._sources,
            log_probs,
        )
        arc_scores = (
            log_alpha[self._sources] + log_probs[self._pieces] + log_beta[self._targets]
        )
        posteriors = np.exp(arc_scores - log_alpha[self._lasts[self._words]])
        return np.bincount(
            self._pieces, posteriors * word_counts[self._words], len(log_probs)
        )


def _words(texts: pa.Array) -> Tokens:
    runs = tokenise(pc.utf8_lower(texts), _LETTERS)
    n_chunks = -((runs.starts - runs.ends) // WORD_BYTES)
    starts = np.repeat(runs.starts, n_chunks) + WORD_BYTES * concat_ranges(
        np.zeros_like(n_chunks), n_chunks
    )
    ends = np.minimum(starts + WORD_BYTES, np.repeat(runs.ends, n_chunks))
    return Tokens(runs.data, starts, ends, sizes_to_offsets(n_chunks)[runs.bounds])


def _iter_lattices(
    trie: PieceTrie, tokens: Tokens, words: np.ndarray, n_languages: int
) -> Iterator[tuple[slice, Lattice]]:
    sizes = tokens.ends[words] - tokens.starts[words] + 1
    for start, end in slice_bounds(sizes, LATTICE_CELLS // max(n_languages, 8)):
        yield slice(start, end), Lattice(trie, tokens, words[start:end])


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models. `log_probs` has shape (pieces, languages), and `languages` is sorted."""

    languages: list[str]
    trie: PieceTrie
    log_probs: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log-likelihoods of shape (texts, languages)."""
        tokens = _words(texts)
        words, codes = tokens.distinct()
        word_scores = np.empty((len(self.languages), len(words)))
        for word_slice, lattice in _iter_lattices(
            self.trie, tokens, words, len(self.languages)
        ):
            word_scores[:, word_slice] = lattice.log_likelihoods(self.log_probs).T
        row_indices = tokens.rows()
        return np.column_stack(
            [
                np.bincount(row_indices, scores[codes], len(texts))
                for scores in word_scores
            ]
        )

    def identify(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Return the most likely language of each text and its posterior probability under a uniform prior."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        has_letter = pc.fill_null(
            pc.match_substring_regex(texts, r"\pL"), False
        ).to_numpy(False)
        scores = self.log_likelihoods(texts)
        confidence = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
        labels = np.array([*self.languages, UNDETERMINED], object)
        return labels[np.where(has_letter, scores.argmax(axis=1), -1)].tolist(), (
            confidence * has_letter
        ).round(9)


def train_languages(
    examples: DataFrame,
    rank_file: str,
    text: str = "text",
    lang: str = "lang",
    max_examples: int = MAX_EXAMPLES,
    iterations: int = 3,
) -> LanguageModel:
    """Fit piece probabilities by expectation maximisation, using at most `max_examples` full texts per language.

    Rows with no language label or no letters are ignored, and texts are deduplicated. Only the expected counts per
    piece and language are collected to the driver. Raises `ValueError` for more than `MAX_LANGUAGES` labels.
    """
    sc = examples.sparkSession.sparkContext
    labelled = examples.select(
        col(lang).cast("string").alias("label"), col(text).alias("text")
    )
    sampled_df = sample_per_label(
        labelled.where(col("text").rlike(r"\p{L}")), max_examples
    )
    sample = ScratchTable(
        sampled_df.repartition(sc.defaultParallelism, "text"), "examples"
    )
    languages = sorted(
        row.label
        for row in sample.rows.select("label").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"{lang} has more than {MAX_LANGUAGES} values, so it cannot hold languages"
        )
    trie = PieceTrie(read_pieces(rank_file))
    model = LanguageModel(
        languages,
        trie,
        np.full((trie.n_pieces, len(languages)), -np.log(trie.n_pieces)),
    )
    for _ in range(iterations if languages else 0):
        counts = _compute_expected_counts(sample.rows, model)
        language_probs = counts / counts.sum(axis=0)
        backoff_probs = (
            language_probs.mean(axis=1, keepdims=True) + 1 / trie.n_pieces
        ) / 2
        model = LanguageModel(
            languages,
            trie,
            np.log((1 - BACKOFF) * language_probs + BACKOFF * backoff_probs),
        )
    sample.drop()
    return model


def _compute_expected_counts(sample: DataFrame, model: LanguageModel) -> np.ndarray:
    broadcast_model = sample.sparkSession.sparkContext.broadcast(model)

    def compute_partition_counts(batches):
        local_model = broadcast_model.value
        counts = np.zeros_like(local_model.log_probs)
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            for label in batch["label"].unique():
                language_index = local_model.languages.index(label.as_py())
                tokens = _words(batch["text"].filter(pc.equal(batch["label"], label)))
                words, codes = tokens.distinct()
                log_probs = local_model.log_probs[:, language_index].copy()
                word_counts = np.bincount(codes)
                for word_slice, lattice in _iter_lattices(
                    local_model.trie, tokens, words, 1
                ):
                    counts[:, language_index] += lattice.expected_counts(
                        log_probs, word_counts[word_slice]
                    )
        nonzero_cells = np.flatnonzero(counts)
        yield nonzero_cells, counts.flat[nonzero_cells]

    totals = (
        map_partitions(sample, compute_partition_counts, "cell long, n double")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    broadcast_model.unpersist()
    counts = np.zeros_like(model.log_probs)
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return counts


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add the most likely language of each full text as `lang_pred` and its probability as `score`.

    Texts that are null or have no letters get `und` with a score of 0, as do all texts if the model has no languages.
    Ties are broken in code point order. Predictions depend only on the text, so duplicate rows get the same result.
    Empty input gives empty output. Other columns, including nulls, are preserved unless an output column replaces them.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def identify(texts):
        return broadcast_model.value.identify(texts)

    slice_bytes = SLICE_BYTES * 16 // max(len(model.languages), 16)
    return add_computed_columns(
        docs, text, identify, "lang_pred string, score double", slice_bytes
    )

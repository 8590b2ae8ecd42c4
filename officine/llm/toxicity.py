"""Clause-level toxicity scoring with a weighted finite-state grammar and a lexicon learned from labelled data.

`toxic_grammar` defines how context adjusts a word's weight. Training learns which words are insults and with what
probability, so the grammar also works for languages and slang that its seed lexicon does not cover.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exp,
    expr,
    least,
    lit,
    make_valid_utf8,
    when,
    xxhash64,
)

from officine.llm.tasks import add_computed_columns, map_partitions, slice_batches
from officine.llm.tokens import (
    DIGITS,
    LETTERS,
    Tokens,
    byte_classes,
    list_array,
    tokenise,
)
from officine.llm.toxic_grammar import WORDS, Symbol, match_log_odds
from officine.sources.scratch import ScratchTable

MAX_CANDIDATES = 50_000
MAX_EXAMPLES = 50_000
MIN_PRECISION = 0.6
MIN_GAIN = 0.5
# Prior odds that a word is an insult.
INSULT_ODDS = 1 / 5000
# Probability that a word is toxic, ignoring context: the priors for insults and violent words, and the upper bound.
INSULT_PRIOR = 0.15
VIOLENCE_PRIOR = 0.005
SUREST = 0.9
PRIOR_TEXTS = 2
SLICE_BYTES = 4 << 20

_CLAUSE_MARKS = b'.!?;\n"'
_CLASSES = byte_classes(LETTERS + DIGITS, _CLAUSE_MARKS, b",")
_SYMBOL_OF_FIRST_BYTE = np.where(
    np.isin(np.arange(256), list(_CLAUSE_MARKS)), Symbol.END, Symbol.OTHER
)
_SYMBOL_BY_WORD = {
    word: symbol for symbol, words in WORDS.items() for word in words.split()
}
# Normalise typographic quotation marks, contracted negations, and other non-ASCII punctuation and symbols.
_TEXT_REPLACEMENTS = (
    ("[«»“”„]", '"'),
    ("n['’]t", " not"),
    (r"[\x{80}-\x{BF}\x{2000}-\x{2BFF}\x{FE0F}\x{1F000}-\x{1FAFF}]", " "),
)


def _tokenise_texts(texts: pa.Array) -> Tokens:
    texts = pc.utf8_lower(texts)
    for pattern, replacement in _TEXT_REPLACEMENTS:
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    return tokenise(texts, _CLASSES)


def _build_word_index(words: list[str]) -> pd.Index:
    return pd.Index(tokenise(pa.array(words, pa.string()), _CLASSES).hashes())


class ToxicityModel:
    """A grammar-based toxicity scorer. `insults` maps words to toxicity probabilities, extending the seed lexicon."""

    def __init__(self, insults: Mapping[str, float] | None = None):
        self.insults = dict.fromkeys(WORDS[Symbol.INSULT].split(), INSULT_PRIOR) | dict(
            insults or {}
        )
        symbols = _SYMBOL_BY_WORD | dict.fromkeys(self.insults, Symbol.INSULT)
        probs = np.array([self.insults.get(word, VIOLENCE_PRIOR) for word in symbols])
        self._index = _build_word_index(list(symbols))
        if len(self._index) != len(symbols):
            raise ValueError("each insult must be a single word")
        self._symbols = np.array(list(symbols.values()))
        self._log_odds = np.log(probs / (1 - probs))

    def matched_clauses(self, texts: pa.Array) -> Iterator[tuple[int, float, bytes]]:
        """Yield each matched clause's row index, the probability that any of its matches is toxic, and its text."""
        tokens = _tokenise_texts(texts)
        word_ids = self._index.get_indexer(tokens.hashes())
        fallback_symbols = _SYMBOL_OF_FIRST_BYTE[
            np.frombuffer(tokens.data, np.uint8)[tokens.starts]
        ]
        symbols = np.where(word_ids < 0, fallback_symbols, self._symbols[word_ids])
        boundaries = np.sort(
            np.concatenate([tokens.bounds, np.flatnonzero(symbols == Symbol.END) + 1])
        )
        triggers = np.flatnonzero(
            (symbols == Symbol.INSULT) | (symbols == Symbol.VIOLENCE)
        )
        clause_ids = np.unique(np.searchsorted(boundaries, triggers, "right"))
        rows = np.searchsorted(tokens.bounds, boundaries[clause_ids - 1], "right") - 1
        for row, start, end in zip(
            rows.tolist(),
            boundaries[clause_ids - 1].tolist(),
            boundaries[clause_ids].tolist(),
        ):
            matches = match_log_odds(
                symbols[start:end].tolist(),
                self._log_odds[word_ids[start:end]].tolist(),
            )
            non_toxic_prob = math.prod(
                1 / (1 + math.exp(log_odds)) for log_odds in matches
            )
            yield row, 1 - non_toxic_prob, tokens.data[
                tokens.starts[start] : tokens.ends[end - 1]
            ]

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str | None]]:
        """Return each text's probability of having a toxic clause, matched clause count and most toxic clause."""
        non_toxic_probs = np.ones(len(texts))
        clause_counts = np.zeros(len(texts), np.int64)
        max_probs = [0.0] * len(texts)
        worst_clauses = [None] * len(texts)
        for row, prob, clause in self.matched_clauses(texts):
            non_toxic_probs[row] *= 1 - prob
            clause_counts[row] += 1
            if prob > max_probs[row]:
                max_probs[row], worst_clauses[row] = prob, clause.decode().strip()
        return 1 - non_toxic_probs, clause_counts, worst_clauses


def train_toxicity(
    examples: DataFrame,
    text_col: str = "text",
    label_col: str = "toxic",
    max_candidates: int = MAX_CANDIDATES,
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Learn insults and their weights from texts labelled 1 or 0. Rows with a null label or text are ignored.

    Words are counted over all examples. Model size is bounded by taking the `max_candidates` words most strongly
    associated with toxic texts, and selection among them is fitted on at most `max_examples` toxic texts.
    """
    labelled = examples.select(
        (col(label_col).cast("int") == 1).alias("toxic"),
        make_valid_utf8(text_col).alias("text"),
    )
    texts = ScratchTable(labelled.dropna(), "examples")
    word_counts = ScratchTable(_count_words(texts.rows), "words")
    is_seed_word = col("word").isin(list(_SYMBOL_BY_WORD))
    toxic_rate = texts.rows.agg(expr("(count_if(toxic) + 1) / (count(*) + 2)")).first()[
        0
    ]
    scored = word_counts.rows.withColumn(
        "chance", _insult_probability(is_seed_word, toxic_rate)
    )
    candidates = (
        scored.where(~is_seed_word)
        .orderBy(desc("chance"), desc("n_toxic"), "word")
        .take(max_candidates)
    )
    selected = _select_insults(texts.rows.where("toxic"), candidates, max_examples)
    selected += [
        row
        for row in scored.where(is_seed_word).collect()
        if _SYMBOL_BY_WORD[row.word] == Symbol.INSULT
    ]
    texts.drop()
    word_counts.drop()
    return ToxicityModel({row.word: row.chance for row in selected})


def _insult_probability(is_seed_word: Column, toxic_rate: float) -> Column:
    """Return a word's smoothed precision times the posterior probability that it is an insult (1 for seed words)."""
    toxic_weight = math.log(1 - SUREST + SUREST / toxic_rate)
    non_toxic_weight = math.log(1 - SUREST)
    log_odds = (
        math.log(INSULT_ODDS)
        + col("n_toxic") * toxic_weight
        + expr("n_texts - n_toxic") * non_toxic_weight
    )
    precision = (col("n_toxic") + PRIOR_TEXTS * INSULT_PRIOR) / (
        col("n_texts") + PRIOR_TEXTS
    )
    return least(precision, lit(SUREST)) * when(is_seed_word, 1.0).otherwise(
        1 / (1 + exp(-log_odds))
    )


def _count_words(texts: DataFrame) -> DataFrame:
    """Compute total and toxic document frequencies for seed words and words associated with toxic texts."""

    def count_frequencies(batches):
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            tokens = _tokenise_texts(batch["text"])
            unique_indices, codes = tokens.distinct()
            codes, rows = np.divmod(
                pd.unique(codes * len(batch) + tokens.rows()), len(batch)
            )
            toxic_codes = codes[batch["toxic"].to_numpy(False)[rows]]
            yield tokens.spellings(unique_indices), np.bincount(codes), np.bincount(
                toxic_codes, minlength=len(unique_indices)
            )

    is_candidate = expr(f"n_toxic >= 2 AND n_toxic >= {MIN_PRECISION} * n_texts") & col(
        "word"
    ).rlike(r"\p{L}")
    return (
        map_partitions(
            texts, count_frequencies, "word string, n_texts long, n_toxic long"
        )
        .groupBy("word")
        .agg(F.sum("n_texts").alias("n_texts"), F.sum("n_toxic").alias("n_toxic"))
        .where(is_candidate | col("word").isin(list(_SYMBOL_BY_WORD)))
    )


def _select_insults(
    toxic_texts: DataFrame, candidates: list, max_examples: int
) -> list:
    """Greedily select the candidates that cover the most toxic texts, halving a text's weight each time it is covered.

    Rare words can correlate with toxicity by chance, especially when a toxic text has near-duplicates. They get
    little gain here, because their texts are soon covered by more frequent words.
    """
    if not candidates:
        return []
    index = _build_word_index([row.word for row in candidates])

    def find_candidates(texts):
        tokens = _tokenise_texts(texts)
        candidate_ids = index.get_indexer(tokens.hashes())
        rows, candidate_ids = np.divmod(
            np.unique((tokens.rows() * len(index) + candidate_ids)[candidate_ids >= 0]),
            len(index),
        )
        return [
            list_array(np.searchsorted(rows, np.arange(len(texts) + 1)), candidate_ids)
        ]

    word_sets = (
        add_computed_columns(toxic_texts, "text", find_candidates, "words array<int>")
        .select("words")
        .distinct()
    )
    sample = (
        word_sets.orderBy(xxhash64("words"))
        .limit(max_examples)
        .toArrow()["words"]
        .combine_chunks()
    )
    word_ids = sample.flatten().to_numpy()
    text_ids = pc.list_parent_indices(sample).to_numpy()
    # Discount one text per word, since a word seen in a single text does not generalise.
    doc_freqs = np.bincount(word_ids, minlength=len(candidates))
    word_weights = np.array([row.chance for row in candidates]) * (
        1 - 1 / np.maximum(doc_freqs, 1)
    )
    text_weights, selected = np.ones(len(sample)), []
    while (
        gains := word_weights
        * np.bincount(word_ids, text_weights[text_ids], len(candidates))
    ).max() >= MIN_GAIN:
        best_id = gains.argmax()
        selected.append(candidates[best_id])
        text_weights[text_ids[word_ids == best_id]] /= 2
        is_eligible = (gains[word_ids] >= MIN_GAIN) & (word_ids != best_id)
        word_ids = word_ids[is_eligible]
        text_ids = text_ids[is_eligible]
    return selected


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add each document's toxicity `score` (0 to 1), matched clause count `n_clauses` and lowercased `worst_clause`.

    Texts with no match, including null and empty ones, score 0 and have a null `worst_clause`. Ties go to the first
    clause. Scores depend only on the text, so duplicate rows score the same, and empty input gives empty output.
    Other columns pass through unchanged, including nulls, unless an output column of the same name replaces them.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts):
        return broadcast_model.value.score(texts)

    return add_computed_columns(
        docs, text_col, score, "score double, n_clauses long, worst_clause string"
    )

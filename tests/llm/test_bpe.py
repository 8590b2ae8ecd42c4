"""Tests for tree-reduction BPE encoding: parity with tiktoken and round-trip decoding."""

import hashlib
import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from officine.llm import queries
from officine.llm.bpe import SPLIT_PATTERN, BpeCodec, decode_ids, encode_texts
from officine.llm.vocabulary import ENCODING_RANKS, read_pieces, vocabulary_path
from officine.sources.tables import create_literal_table
from tests.helpers import read_rows, rows
from tests.llm.helpers import make_corpus, generate_text, with_clashing_columns

RANK_FILE = vocabulary_path(ENCODING_RANKS)
PIECES = read_pieces(RANK_FILE)
CODEC = BpeCodec(PIECES)
expected_ids = tiktoken.Encoding(
    "own",
    pat_str=SPLIT_PATTERN,
    mergeable_ranks={p: r for r, p in enumerate(PIECES)},
    special_tokens={},
).encode_ordinary

TRICKY = [*" \n\t\r\x00\x1c\x85\xa0\u2003\u180e\ufeff'stdé1٣.-字😀"]
TRICKY += ["  ", "'ll", "'re", "ve", "the", "ing", "<|endoftext|>"]
TEXTS = st.lists(st.sampled_from(TRICKY), max_size=40).map("".join) | st.text(
    st.characters(max_codepoint=0x7FF)
)


@settings(max_examples=400, deadline=None, derandomize=True)
@given(st.lists(TEXTS))
def test_encoding_matches_tiktoken_and_round_trips(texts):
    ids = CODEC.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert CODEC.decode(ids) == [text.encode() for text in texts]


def test_encoding_matches_tiktoken_for_all_bmp_characters():
    texts = [
        "a{0}'s1{0}  {0}.\n\n{0}".format(chr(code))
        for code in (*range(0xD800), *range(0xE000, 0x10000))
    ]
    assert CODEC.encode(pa.array(texts)).to_pylist() == list(map(expected_ids, texts))


@pytest.mark.parametrize("seed", range(30))
def test_tree_reduction_matches_sequential_bpe_with_long_range_merges(seed):
    rng = random.Random(seed)
    merged_pieces = sorted(
        {bytes(rng.choices(b"abc", k=rng.randint(2, 4))) for _ in range(40)}
    )
    rng.shuffle(merged_pieces)
    codec = BpeCodec([bytes([byte]) for byte in range(256)] + merged_pieces)
    words = [bytes(rng.choices(b"abc", k=rng.randint(5, 90))) for _ in range(100)]
    assert codec.encode_words(pa.array(words, pa.large_binary())).to_pylist() == list(
        map(codec.merge, words)
    )


def test_handles_edge_case_rows(spark):
    texts = [
        None,
        "",
        " ",
        "twice",
        "twice",
        "a" * 20_001,
        generate_text(1, 3000).replace(" ", ""),
        generate_text(2, 2000) * 100,
    ]
    encoded = encode_texts(
        with_clashing_columns(make_corpus(spark, texts, [None] * 8)), RANK_FILE
    )
    result = decode_ids(encoded, RANK_FILE).select(
        "token_ids", "n_tokens", "decoded", "_result", "`a.b`"
    )
    expected = [
        (
            ids := expected_ids(text or ""),
            len(ids),
            (text or "").encode(),
            "mine",
            "mine",
        )
        for text in texts
    ]
    assert rows(result) == expected
    assert rows(encode_texts(make_corpus(spark, []), RANK_FILE, round_trip=True)) == []


def test_decoding_skips_null_ids(spark):
    ids_df = create_literal_table(
        spark, [(None,), ([None, *expected_ids("yes")],)], "token_ids array<int>"
    )
    assert rows(decode_ids(ids_df, RANK_FILE).select("decoded")) == [(b"",), (b"yes",)]


def test_encoded_documents_match_tiktoken_on_sample_data(spark, sample_dir):
    def make_expected_row(doc):
        ids = expected_ids(doc["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), doc["text"])
        )
        return doc["doc_id"], len(ids), *digests

    documents = read_rows(sample_dir, "documents")
    assert sorted(rows(queries.encoded_documents(spark, sample_dir))) == sorted(
        map(make_expected_row, documents)
    )

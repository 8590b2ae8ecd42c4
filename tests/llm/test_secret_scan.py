"""Tests for secret detection in plain text and nested encodings. All credentials are fake."""

import base64
import bz2
import gzip
import hashlib
import itertools
import lzma
import re
import zlib
from urllib.parse import quote

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from officine.llm import queries, secret_scan
from officine.llm.secret_scan import find_secrets, redact_secrets, scan_text
from tests.helpers import read_rows, rows
from tests.llm.helpers import make_corpus, with_clashing_columns

SECRET = 'Password = "n0t/a+real_one"'
KEY = "AKIA" + "MADEUP00" * 2
REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def make_compressed_encoder(compress):
    return lambda text: base64.b64encode(compress(text.encode())).decode()


ENCODERS = {
    "url": lambda text: quote(text, safe=""),
    "backslashes": lambda text: "".join(f"\\u{ord(char):04x}" for char in text),
    "references": lambda text: "".join(f"&#{ord(char)};" for char in text),
    "invisible": "\u200b".join,
    "base64": make_compressed_encoder(bytes),
    "url-safe base64": lambda text: base64.urlsafe_b64encode(text.encode())
    .decode()
    .rstrip("="),
    "wrapped base64": lambda text: base64.encodebytes(("-" * 50 + " " + text).encode())
    .decode()
    .strip(),
    "gzip": make_compressed_encoder(gzip.compress),
    "zlib": make_compressed_encoder(zlib.compress),
    "bzip2": make_compressed_encoder(bz2.compress),
    "xz": make_compressed_encoder(lzma.compress),
    "zstd": make_compressed_encoder(zstandard.compress),
    "gzip twice": make_compressed_encoder(
        lambda data: gzip.compress(gzip.compress(data))
    ),
    "second member": make_compressed_encoder(
        lambda data: gzip.compress(b"harmless") + gzip.compress(data)
    ),
}


def reference_spans(text, whole_matches=False):
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize("outer", ENCODERS)
def test_decodes_nested_encodings_and_reports_spans_within_payload(outer):
    for middle, inner in itertools.product(
        ENCODERS, ["url", "backslashes", "base64", "gzip"]
    ):
        payload = ENCODERS[outer](ENCODERS[middle](ENCODERS[inner](SECRET)))
        findings = [
            secret
            for secret in scan_text(f"é😀 see\n {payload} there")
            if secret.kind == "assign"
        ]
        assert findings and all(
            8 <= secret.start < secret.end <= 8 + len(payload) for secret in findings
        ), (middle, inner)


def test_escaped_value_maps_to_exact_source_offsets():
    text = "é ?a=1&token%253D%2541bc%5Cu0064efgh&b=2"
    ((kind, start, end, encodings),) = scan_text(text)
    assert (kind, text[start:end], sorted(encodings)) == (
        "assign",
        "%2541bc%5Cu0064efgh",
        ["unicode", "url", "url"],
    )


def test_decoding_depth_is_unlimited():
    findings = scan_text("token%" + "25" * 300 + "3Dabcdefgh")
    assert [secret.encodings for secret in findings if secret.kind == "assign"] == [
        ("url",) * 301
    ]


def test_scan_terminates_when_layer_decodes_to_itself(monkeypatch):
    monkeypatch.setattr(
        secret_scan,
        "inner_layers",
        lambda layer, _: [layer.inner(KEY, "quine", lambda *span: span)],
    )
    assert scan_text("x" * 20) == [("access", 0, 20, ("quine",))]


def test_reports_decompression_bomb_as_opaque():
    bomb = ENCODERS["gzip twice"](" " * 3_000_000 + SECRET)
    assert [secret[:3] for secret in scan_text(bomb, max_growth=100_000)] == [
        ("opaque", 0, len(bomb))
    ]
    assert [secret.kind for secret in scan_text(bomb)] == ["assign"]


def test_ignores_benign_and_malformed_encodings():
    encoded = [
        encode("nothing to see in this sentence, token: short")
        for encode in ENCODERS.values()
    ]
    malformed = ["100%", "%zz", "\\u12", "&nope;", "H4sI" + "Q" * 40, "ſecret=abcdefgh"]
    assert scan_text(" ".join(encoded + malformed)) == []


FRAGMENTS = [
    *"=:'\" \n%é",
    "token",
    "API_KEY",
    "AKIA",
    "ABCD1234",
    "0123456789abcdef",
    "%41",
    "%ff",
    "\\ud800",
    "eJwr",
]


@settings(max_examples=500, deadline=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=5).map("".join))
def test_always_reports_plain_text_matches(text):
    findings = scan_text(text)
    assert [
        secret[:3] for secret in findings if not secret.encodings
    ] == reference_spans(text)
    assert all(0 <= secret.start < secret.end <= len(text) for secret in findings)


def test_handles_edge_case_rows(spark):
    filler = "word " * 400_000
    texts = [
        None,
        "",
        f"token={KEY}!",
        f"token={KEY}!",
        filler + ENCODERS["gzip"](SECRET),
    ]
    docs_df = with_clashing_columns(make_corpus(spark, texts, [None, 1, 2, 2, 3]))
    expected_kinds = [[], [], ["assign", "access"], ["assign", "access"], ["assign"]]
    assert [
        kinds for (kinds,) in rows(find_secrets(docs_df).select("secrets.kind"))
    ] == expected_kinds
    redacted_texts = [
        None,
        "",
        "token=[SECRET]!",
        "token=[SECRET]!",
        filler + "[SECRET]",
    ]
    assert rows(redact_secrets(docs_df).select("text", "secrets")) == [
        (text, "mine") for text in redacted_texts
    ]
    assert rows(find_secrets(make_corpus(spark, []))) == []


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    cases = [
        (None, (0, 0, 0), "", ""),
        ("password = 1234567", (0, 0, 0), "", ""),
        (f"é😀 {SECRET}", (1, 0, 0), "assign:3:29", ""),
        (f"token={KEY} 100%25", (1, 1, 0), "assign:0:26,access:6:26", ""),
        ("0" * 31 + "apikey:abcdefgh", (1, 0, 1), "hex:0:32,assign:31:46", ""),
        ("secret=abcdefgh token%3Dabcdefgh", (1, 0, 0), "assign:0:15", ",assign:16:32"),
    ]
    make_corpus(spark, [text for text, *_ in cases]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert sorted(rows(queries.document_secrets(spark, str(tmp_path)))) == [
        (
            doc_id,
            *counts,
            hashlib.sha256(plain_spans.encode()).hexdigest(),
            plain_spans + encoded_spans,
        )
        for doc_id, (_, counts, plain_spans, encoded_spans) in enumerate(cases)
    ]


def test_sample_documents_match_reference(spark, sample_dir):
    def make_expected_row(doc):
        spans = reference_spans(doc["text"], whole_matches=True)
        formatted_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES)
        return (
            doc["doc_id"],
            *counts,
            hashlib.sha256(formatted_spans.encode()).hexdigest(),
            formatted_spans,
        )

    expected = sorted(map(make_expected_row, read_rows(sample_dir, "documents")))
    assert sorted(
        rows(queries.document_secrets(spark, sample_dir))
    ) == expected and any(row[-1] for row in expected)

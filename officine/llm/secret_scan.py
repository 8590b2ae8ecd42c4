"""Detect credentials in text, including under arbitrarily nested escaping, base64 and compression.

The input text is the first layer of a worklist. Each layer is scanned, and any decodable content becomes a new
layer that maps its offsets back to the source. The scan ends when no decoder yields an unseen layer.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import xxhash
from pyspark.sql import DataFrame

from officine.llm.encodings import DecodedLayer, inner_layers
from officine.llm.tasks import add_computed_columns


class Rule(NamedTuple):
    """Reports capture `group` if it has at least `min_length` characters. Matches are leftmost and non-overlapping."""

    kind: str
    pattern: re.Pattern
    group: int
    min_length: int


# Credential assignments, cloud access key ids and long hexadecimal keys.
RULES = (
    Rule(
        "assign",
        re.compile(
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        2,
        8,
    ),
    Rule("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    Rule("hex", re.compile(r"[0-9a-f]{32,}"), 0, 32),
)
OPAQUE = "opaque"
KINDS = [*(rule.kind for rule in RULES), OPAQUE]

MAX_GROWTH = 32 << 20
PLACEHOLDER = "[SECRET]"
SECRETS_TYPE = (
    "array<struct<kind: string, start: long, end: long, encodings: array<string>>>"
)


class Secret(NamedTuple):
    kind: str
    start: int
    end: int
    encodings: tuple[str, ...]


def _match_rules(layer: DecodedLayer, whole_matches: bool) -> Iterator[Secret]:
    for rule in RULES:
        for match in rule.pattern.finditer(layer.text):
            if len(match[rule.group]) >= rule.min_length:
                start, end = match.span(0 if whole_matches else rule.group)
                yield Secret(rule.kind, *layer.locate(start, end), layer.encodings)


def _scan_nested_layers(
    root: DecodedLayer, max_growth: int, whole_matches: bool
) -> Iterator[Secret]:
    """Scan an encoded span and all of its nested layers breadth-first."""
    worklist, seen = deque([root]), set()
    start, end = root.extent()
    budget = max_growth + 16 * (end - start) - len(root.text)
    while worklist:
        layer = worklist.popleft()
        layer_key = (
            layer.extent(),
            xxhash.xxh3_128_intdigest(layer.text.encode(errors="surrogatepass")),
        )
        if layer_key in seen:
            continue
        seen.add(layer_key)
        yield from _match_rules(layer, whole_matches)
        for child in inner_layers(layer, budget):
            budget -= child.cost
            if budget < 0:
                yield Secret(OPAQUE, start, end, root.encodings)
                return
            worklist.append(child)


def scan_text(
    text: str, max_growth: int = MAX_GROWTH, whole_matches: bool = False
) -> list[Secret]:
    """Return a text's secrets sorted by start, kind and end. Among duplicates, keep the one with fewest encodings."""
    root = DecodedLayer(text)
    findings = list(_match_rules(root, whole_matches))
    for layer in inner_layers(root, max_growth):
        findings.extend(_scan_nested_layers(layer, max_growth, whole_matches))
    deduped = {
        secret[:3]: secret
        for secret in sorted(findings, key=lambda secret: -len(secret.encodings))
    }
    return sorted(
        deduped.values(),
        key=lambda secret: (secret.start, KINDS.index(secret.kind), secret.end),
    )


def find_secrets(
    docs: DataFrame,
    text_col: str = "text",
    max_growth: int = MAX_GROWTH,
    whole_matches: bool = False,
) -> DataFrame:
    """Add a `secrets` column with each secret's `kind`, `start` and `end` in code points, and enclosing `encodings`.

    Spans refer to the original text. A decoded secret's span covers its escape sequences, or the entire base64 run
    containing it. An encoded span whose layers total more than 16 times its size plus `max_growth` characters is
    treated as a decompression bomb and reported in full as `opaque`, so unscanned content never passes as clean.

    An assignment's span covers its value. With `whole_matches`, it starts at the credential name instead.

    Null and empty texts have no secrets, and long texts are not truncated. Rows are scanned independently, so
    duplicates are preserved and empty input returns an empty result. Other columns pass through, including nulls,
    but an existing `secrets` column is overwritten.
    """

    def scan_batch(texts):
        return [
            [
                scan_text(text or "", max_growth, whole_matches)
                for text in texts.to_pylist()
            ]
        ]

    return add_computed_columns(docs, text_col, scan_batch, f"secrets {SECRETS_TYPE}")


def redact_secrets(
    docs: DataFrame,
    text_col: str = "text",
    placeholder: str = PLACEHOLDER,
    max_growth: int = MAX_GROWTH,
) -> DataFrame:
    """Replace each span that `find_secrets` detects with a placeholder, merging overlaps. Null texts stay null."""

    def redact_text(original: str) -> str:
        parts, cursor = [], 0
        for secret in scan_text(original, max_growth):
            if secret.start >= cursor:
                parts += [original[cursor : secret.start], placeholder]
            cursor = max(cursor, secret.end)
        return "".join([*parts, original[cursor:]])

    def redact_batch(texts):
        return [[text and redact_text(text) for text in texts.to_pylist()]]

    return add_computed_columns(docs, text_col, redact_batch, f"`{text_col}` string")

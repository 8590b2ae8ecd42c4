"""Single-step decoding for the secret scan, with offset mappings from decoded text back to its source."""

from __future__ import annotations

import base64
import bz2
import html
import lzma
import re
import unicodedata
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import zstandard

Span = tuple[int, int]


@dataclass(frozen=True)
class DecodedLayer:
    """A layer of decoded text. `to_parent` maps a span of it to the span that encodes it in the parent layer.

    Bytes that are not UTF-8 are kept as escaped surrogates, so a layer can hold a binary payload.
    """

    text: str
    encodings: tuple[str, ...] = ()
    parent: DecodedLayer | None = None
    to_parent: Callable[[int, int], Span] | None = None
    cost: int = 0

    def inner(
        self, content: str | bytes, encoding: str, to_parent: Callable[[int, int], Span]
    ) -> DecodedLayer:
        text = (
            content
            if isinstance(content, str)
            else content.decode(errors="surrogateescape")
        )
        return DecodedLayer(
            text,
            (*self.encodings, encoding),
            self,
            to_parent,
            len(content) + 64 * len(self.encodings),
        )

    def locate(self, start: int, end: int) -> Span:
        """Map a span of this layer back to its span in the original text."""
        layer = self
        while layer.parent:
            start, end = layer.to_parent(start, end)
            layer = layer.parent
        return start, end

    def extent(self) -> Span:
        return self.locate(0, len(self.text))


def _decode_percent_escape(escape: str) -> str:
    return bytes.fromhex(escape.replace("%", "")).decode(errors="surrogateescape")


def _decode_unicode_escape(escape: str) -> str:
    if escape[0] == "&":
        return html.unescape(escape)
    if len(escape) == 1:
        return (
            ""
            if unicodedata.category(escape) == "Cf"
            else unicodedata.normalize("NFKC", escape)
        )
    if len(escape) == 2:
        return escape[1]
    code_point = int(escape[2:].strip("{}"), 16)
    return (
        chr(code_point)
        if code_point < 0xD800 or 0xDFFF < code_point <= 0x10FFFF
        else "\ufffd"
    )


# One percent-encoded UTF-8 character, falling back to a single byte.
_PERCENT = re.compile(r"%(?ai:[c-f][0-9a-f](?:%[89ab][0-9a-f]){1,3}|[0-9a-f]{2})")
# Backslash escapes, HTML character references, invisible characters and ASCII homoglyphs.
_UNICODE = re.compile(
    r"""\\(?:u[0-9a-fA-F]{4}|u\{[0-9a-fA-F]{1,6}\}|U[0-9a-fA-F]{8}|x[0-9a-fA-F]{2}|["'/\\])"""
    r"|&(?:#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[a-z]{2,8});"
    r"|[\u00a0\u00ad\u200b-\u200f\u2060\u3000\ufeff\uff01-\uff5e\U0001d400-\U0001d7ff]"
)
_ESCAPES = (
    ("url", _PERCENT, _decode_percent_escape),
    ("unicode", _UNICODE, _decode_unicode_escape),
)

# Standard or URL-safe alphabet. The shortest secret has 14 characters, which take 19 in base64.
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{19,}={0,2}")
_NEXT_LINE = re.compile(r"\r?\n([A-Za-z0-9+/_-]+={0,2})")
_WRAP_WIDTHS = (64, 76)
_READABLE = re.compile(rb"[\t\n\r -~]{14}")

# The name, magic bytes and decompressor factory of each format.
_COMPRESSIONS = (
    ("gzip", (b"\x1f\x8b",), lambda: zlib.decompressobj(31)),
    ("zlib", (b"\x78\x01", b"\x78\x5e", b"\x78\x9c", b"\x78\xda"), zlib.decompressobj),
    ("bzip2", (b"BZh",), bz2.BZ2Decompressor),
    ("xz", (b"\xfd7zXZ\x00",), lambda: lzma.LZMADecompressor(memlimit=128 << 20)),
    ("zstd", (b"\x28\xb5\x2f\xfd",), lambda: _ZstdDecompressor()),
)
_MAGIC = tuple(magic for _, magics, _ in _COMPRESSIONS for magic in magics)


class _ZstdDecompressor:
    """Adapts Zstandard to the standard library's decompressor interface."""

    unused_data = b""

    def decompress(self, data: bytes, max_length: int) -> bytes:
        return (
            zstandard.ZstdDecompressor()
            .stream_reader(data, read_across_frames=True)
            .read(max_length)
        )


def inner_layers(layer: DecodedLayer, max_bytes: int) -> Iterator[DecodedLayer]:
    """Yield every layer produced by one more decoding step. Decompression stops just past `max_bytes`."""
    yield from _decompress_layer(layer, max_bytes)
    for name, pattern, decode in _ESCAPES:
        cursor = 0
        while match := pattern.search(layer.text, cursor):
            start = layer.text.rfind("\n", 0, match.start()) + 1
            cursor = _line_end(layer.text, match.end())
            while pattern.search(
                layer.text, cursor, next_line_end := _line_end(layer.text, cursor + 1)
            ):
                cursor = next_line_end
            text, to_parent = _unescape(layer.text, start, cursor, pattern, decode)
            if text and text != layer.text[start:cursor]:
                yield layer.inner(text, name, to_parent)
    yield from _decode_base64_payloads(layer)


def _line_end(text: str, start: int) -> int:
    end = text.find("\n", start)
    return len(text) if end < 0 else end


def _unescape(
    text: str, start: int, end: int, pattern: re.Pattern, decode: Callable[[str], str]
):
    """Return `text[start:end]` unescaped, and a function that maps its spans back to the source.

    Literal text maps by offset, and a decoded escape maps to the whole escape sequence.
    """
    parts, part_offsets, source_spans, size = [], [], [], 0

    def add_part(part: str, source_span: Span, is_escape: bool) -> None:
        nonlocal size
        if part:
            parts.append(part)
            part_offsets.append(size)
            source_spans.append((*source_span, is_escape))
            size += len(part)

    for match in pattern.finditer(text, start, end):
        add_part(text[start : match.start()], (start, match.start()), False)
        add_part(decode(match[0]), match.span(), True)
        start = match.end()
    add_part(text[start:end], (start, end), False)

    def get_source_span(position: int) -> Span:
        part_idx = bisect_right(part_offsets, position) - 1
        source_start, source_end, is_escape = source_spans[part_idx]
        source_position = source_start + position - part_offsets[part_idx]
        return (
            (source_start, source_end)
            if is_escape
            else (source_position, source_position + 1)
        )

    return "".join(parts), lambda span_start, span_end: (
        get_source_span(span_start)[0],
        get_source_span(span_end - 1)[1],
    )


def _decode_base64_payloads(layer: DecodedLayer) -> Iterator[DecodedLayer]:
    """Decode base64 payloads, including line-wrapped ones, that contain text or a compressed stream.

    All four alignments are tried, because a match may begin with the end of a path or of a name.
    """
    cursor = 0
    while match := _BASE64.search(layer.text, cursor):
        line_spans = [match.span()]
        while (
            line_spans[-1][1] - line_spans[-1][0] in _WRAP_WIDTHS
            and layer.text[line_spans[-1][1] - 1] != "="
        ):
            if not (next_line := _NEXT_LINE.match(layer.text, line_spans[-1][1])):
                break
            line_spans.append(next_line.span(1))
        cursor = line_spans[-1][1]
        encoded = "".join([layer.text[start:end] for start, end in line_spans]).rstrip(
            "="
        )
        # Skip ordinary long words: text or compressed data never encodes to lower-case letters alone.
        if encoded.isalpha() and encoded[1:].islower():
            continue
        for offset in range(4):
            aligned = encoded[
                offset : len(encoded) - ((len(encoded) - offset) % 4 == 1)
            ]
            data = base64.urlsafe_b64decode(aligned + "==")
            if (
                data.startswith(_MAGIC)
                or _READABLE.search(data)
                or "\ufffd" not in data.decode(errors="replace")
            ):
                yield layer.inner(
                    data,
                    "base64",
                    lambda *_, span=(match.start() + offset, cursor): span,
                )


def _decompress_layer(layer: DecodedLayer, max_bytes: int) -> Iterator[DecodedLayer]:
    """If the layer is a compressed stream, yield its decompressed content and any trailing data."""
    header = layer.text[:6].encode(errors="surrogateescape")
    for name, magics, make_decompressor in _COMPRESSIONS:
        if header.startswith(magics):
            decompressor = make_decompressor()
            try:
                content = decompressor.decompress(
                    layer.text.encode(errors="surrogateescape"), max_bytes + 1
                )
            except (zlib.error, lzma.LZMAError, zstandard.ZstdError, OSError):
                return
            for part in filter(None, (content, decompressor.unused_data)):
                yield layer.inner(part, name, lambda *_: (0, len(layer.text)))

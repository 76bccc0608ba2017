"""Detect credentials in text by regex matching and by decoding and parsing encoded candidates."""

import re
import string
from collections.abc import Iterator
from itertools import chain, pairwise

from pyspark.sql import DataFrame

from pricebook.llm.key_formats import decode_base64, is_private_key, is_signed_token
from pricebook.llm.workers import apply_text_udf

Span = tuple[str, int, int]

# Secret kind -> (regex, capture group to check, minimum length of that group).
_PLAIN_PATTERNS = {
    "assign": (
        re.compile(
            r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        2,
        6,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
PLAIN_KINDS = tuple(_PLAIN_PATTERNS)
KINDS = (*PLAIN_KINDS, "private_key", "signed_token", "encoded")

# Base64 may wrap after a long line. Inside a JSON string, the line break appears as an escape sequence.
_LINE_BREAK = re.compile(r"(?:\r?\n|(?:\\r)?\\n)[ \t]*")
_BASE64 = re.compile(
    rf"(?!(?<=\\)n)(?=[\w+/-]{{20}})(?:[\w+/-]{{60,}}{_LINE_BREAK.pattern})*[\w+/-]+={{0,2}}",
    re.ASCII,
)
# Between BEGIN and END markers, after any headers, base64 may wrap at any width and contain any whitespace.
_ARMOR_MARKER = re.compile(r"-----(BEGIN|END)\b(?:-?[^-])*-----")
_WHITESPACE = re.compile(r"(?:\s|\\[nrt])+")
_ARMOR_HEADERS = re.compile(rf"(?:{_WHITESPACE.pattern}[\w-]+:.*?(?=[\r\n]|\\[nr]))*")
_ARMORED_BASE64 = re.compile(
    rf"(?!(?<=\\)[nrt])[A-Za-z0-9+/_-]+(?:{_WHITESPACE.pattern}[A-Za-z0-9+/_-]+)*(?:(?:{_WHITESPACE.pattern})?=){{0,2}}"
)
_HEX = re.compile(r"[0-9A-Fa-f]{24,}")
_JWT = re.compile(r"(?<![\w-])e[wy][\w-]{10,}\.[\w-]+\.[\w-]+", re.ASCII)
_MAX_DECODE_DEPTH = 3

_PREFILTER_KEYWORDS = (b"passw", b"secret", b"token", b"key", b"-----begin")
_BASE64_BYTE_MASK = bytes(
    chr(byte) in string.ascii_letters + string.digits + "+/_-" for byte in range(256)
)
_MIN_BASE64_RUN = b"\1" * 20


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Add or replace a ``secrets`` column listing the secret spans detected in ``text``.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Spans are sorted by start, then in
    ``KINDS`` order, and different kinds may overlap. Null or empty text has no spans. Duplicate rows are preserved.

    - ``assign``: a name such as password or token assigned a value of six or more characters.
    - ``access``: a cloud access key id.
    - ``hex``: 24 or more lowercase hex digits.
    - ``private_key``: base64 or hex that decodes to a private key with consistent nested length fields.
    - ``signed_token``: a JWT with a valid header that specifies a signing algorithm.
    - ``encoded``: base64- or hex-encoded text that contains a secret, under at most three layers of encoding.

    Between PEM BEGIN and END markers, base64 is unwrapped across any whitespace and at any line width. Elsewhere it is
    only unwrapped after lines of 60 or more characters.
    """
    secrets = apply_text_udf(
        find_secrets, "array<struct<kind: string, start: int, end: int>>", "text"
    )
    return docs.withColumn("secrets", secrets)


def find_secrets(data: bytes, layers: int = _MAX_DECODE_DEPTH) -> list[Span]:
    """Return the sorted secret spans detected in a single text."""
    lowered = data.lower()
    if _MIN_BASE64_RUN not in data.translate(_BASE64_BYTE_MASK) and not any(
        keyword in lowered for keyword in _PREFILTER_KEYWORDS
    ):
        # Fast path: every kind requires a base64 run or a keyword, so most texts skip the regex scan.
        return []
    text = data.decode(errors="replace")
    spans = set(chain(_find_plain_spans(text), _find_validated_spans(text, layers)))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def _find_plain_spans(text: str) -> Iterator[Span]:
    for kind, (pattern, group, min_length) in _PLAIN_PATTERNS.items():
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if len(match[group]) >= min_length
        )


def _find_validated_spans(text: str, layers: int) -> Iterator[Span]:
    for match in _JWT.finditer(text):
        if is_signed_token(match[0]):
            yield "signed_token", *match.span()
    for match in _HEX.finditer(text):
        if len(match[0]) % 2 == 0 and (
            kind := _classify_decoded(bytes.fromhex(match[0]), layers)
        ):
            yield kind, *match.span()
    armored_spans = list(_find_armored_spans(text, layers))
    yield from armored_spans
    boundaries = [
        0,
        *chain.from_iterable(span[1:] for span in armored_spans),
        len(text),
    ]
    for start, end in zip(boundaries[::2], boundaries[1::2]):
        for match in _BASE64.finditer(text, start, end):
            yield from _find_base64_spans(text, *match.span(), layers)


def _find_armored_spans(text: str, layers: int) -> Iterator[Span]:
    for begin_marker, end_marker in pairwise(_ARMOR_MARKER.finditer(text)):
        if (begin_marker[1], end_marker[1]) == ("BEGIN", "END"):
            body_start = _ARMOR_HEADERS.match(
                text, begin_marker.end(), end_marker.start()
            ).end()
            for match in _ARMORED_BASE64.finditer(text, body_start, end_marker.start()):
                if kind := _classify_decoded(
                    decode_base64(_WHITESPACE.sub("", match[0])), layers
                ):
                    yield kind, *match.span()


def _find_base64_spans(text: str, start: int, end: int, layers: int) -> Iterator[Span]:
    """Yield the secret spans in a base64 candidate that may cover several lines.

    Tries the lines as one wrapped value, then without the last line (which may be unrelated text), then individually.
    """

    def classify_span(span_start: int, span_end: int) -> str | None:
        return _classify_decoded(
            decode_base64(_LINE_BREAK.sub("", text[span_start:span_end])), layers
        )

    boundaries = [
        start,
        *chain.from_iterable(
            match.span() for match in _LINE_BREAK.finditer(text, start, end)
        ),
        end,
    ]
    line_spans = list(zip(boundaries[::2], boundaries[1::2]))
    for _, line_end in reversed(line_spans[1:][-2:]):
        if kind := classify_span(start, line_end):
            yield kind, start, line_end
            return
    yield from (
        (kind, *line_span)
        for line_span in line_spans
        if (kind := classify_span(*line_span))
    )


def _classify_decoded(decoded: bytes, layers: int) -> str | None:
    if is_private_key(decoded):
        return "private_key"
    return (
        "encoded"
        if layers and decoded.isascii() and find_secrets(decoded, layers - 1)
        else None
    )

"""Find and redact e-mail addresses, IP addresses, card numbers and phone numbers.

Each text is scanned as is and, if it contains obfuscation, again after deobfuscation. Spans from
the second scan are mapped back to offsets in the original text.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, isnotnull, when

from citydesk.llm.columns import sanitize_text
from citydesk.llm.transducers import deobfuscate

KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARS = frozenset(
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The look-behind does not affect matches. It avoids retrying at every digit of a long digit run.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "is_disguised": pa.bool_(),
    }
)


class Span(NamedTuple):
    """A PII match with offsets in code points; `end` is exclusive."""

    kind: str
    start: int
    end: int
    is_disguised: bool


def _is_ip(found: str) -> bool:
    octets = (octet.lstrip("0") for octet in found.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card(found: str) -> bool:
    """Return whether the match has 14 to 19 digits and passes the Luhn check."""
    digits = [int(char) for char in islice(filter(str.isdigit, reversed(found)), 20)]
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 14 <= len(digits) <= 19 and (sum(digits[::2]) + doubled_sum) % 10 == 0


def _is_phone(found: str) -> bool:
    return 10 <= sum(map(str.isdigit, found)) <= 15


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield leftmost non-overlapping e-mail spans. Anchoring on the @ keeps the search linear."""
    last_end = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = domain.start()
        while start > last_end and text[start - 1] in _MAILBOX_CHARS:
            start -= 1
        if start < domain.start():
            last_end = domain.end()
            yield start, last_end


def _find_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    yield from (("email", start, end) for start, end in _find_emails(text))
    numeric_detectors = (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    for kind, pattern, is_valid in numeric_detectors:
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def find_pii_spans(text: str) -> list[Span]:
    """Return all PII spans in a text, sorted by start offset and then in `KINDS` order."""
    obfuscated_by_match = dict.fromkeys(_find_identifiers(text), False)
    deobfuscated = deobfuscate(text)
    if deobfuscated.is_changed:
        for kind, start, end in _find_identifiers(deobfuscated.text):
            obfuscated_by_match.setdefault(
                (kind, *deobfuscated.source_span(start, end)), True
            )
    spans = (
        Span(*match, is_obfuscated)
        for match, is_obfuscated in obfuscated_by_match.items()
    )
    return sorted(
        spans, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )


def _mask_spans(text: str, spans: Iterable[Span]) -> str:
    parts, last_end = [], 0
    for span in spans:
        if span.start >= last_end:
            parts += [text[last_end : span.start], f"<{span.kind.upper()}>"]
        last_end = max(last_end, span.end)
    return "".join([*parts, text[last_end:]])


def find_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add `pii_spans`: (`kind`, `start`, `end`, `is_disguised`) for each match in the full text.

    Offsets are code points in the original text, with `end` exclusive. Spans are sorted by start,
    then `KINDS` order, then end. Unobfuscated matches are always kept, so spans may overlap.

    Runs in one pass without a shuffle, in time linear in text length. Every row is returned,
    including duplicates. Null or empty text has no spans, an existing `pii_spans` column is
    replaced, and empty input gives empty output.
    """

    @arrow_udf(
        "array<struct<kind: string, start: int, end: int, is_disguised: boolean>>"
    )
    def detect_pii(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_pii_spans(text.as_py()) for text in texts], pa.list_(_SPAN_TYPE)
        )

    return docs.withColumn("pii_spans", detect_pii(sanitize_text(text_column)))


def redact_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Replace each span from `find_personal_data` with a placeholder for its kind, like `<EMAIL>`.

    Overlapping spans share one placeholder. Null text stays null; rows and other columns are
    unchanged.
    """

    @arrow_udf("string")
    def redact_pii(texts: pa.Array) -> pa.Array:
        source_texts = (text.as_py() for text in texts)
        return pa.array(
            [_mask_spans(text, find_pii_spans(text)) for text in source_texts],
            pa.string(),
        )

    redacted_text = when(isnotnull(text_column), redact_pii(sanitize_text(text_column)))
    return docs.withColumn(text_column, redacted_text)

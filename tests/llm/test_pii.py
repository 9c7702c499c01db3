"""All addresses, card numbers and phone numbers in these tests are synthetic."""

import hashlib
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citydesk.llm.pii import (
    KINDS,
    find_personal_data,
    redact_personal_data,
    find_pii_spans,
)
from citydesk.llm.queries import document_personal_data
from tests.llm.support import EDGE_CASE_DOCS, to_multiset, with_conflicting_columns

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid_match(kind, matched_text):
    digits = [int(char) for char in re.sub(r"\D", "", matched_text)][::-1]
    luhn_sum = sum(
        int("0246813579"[digit]) if i % 2 else digit for i, digit in enumerate(digits)
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in matched_text.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def find_reference_spans(text):
    matches = [
        (kind, match) for kind in KINDS for match in re.finditer(PATTERNS[kind], text)
    ]
    spans = [
        (kind, *match.span())
        for kind, match in matches
        if is_valid_match(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


TEXT_FRAGMENTS = [*"a_@.+-() 0\u200b", "b.c", "1.2", "255", "256", " at ", "one"]
TEXT_FRAGMENTS += ["4111111111111111", "+1 555 0100"]


@settings(max_examples=1_000, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_unobfuscated_spans_match_reference_patterns(text):
    spans = find_pii_spans(text)
    assert [
        span[:3] for span in spans if not span.is_disguised
    ] == find_reference_spans(text)
    assert all(0 <= span.start < span.end <= len(text) for span in spans)


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("email", "ann.lee [at] example [dot] com"),
        ("email", "ann(AT)example.org"),
        ("email", "ann dot lee at mail3 dot example dot com"),
        ("email", "ann AT example DOT org"),
        ("email", "ann.lee7 at example.com"),
        ("email", "ann at example (dot) net"),
        ("email", "ann at example dot us"),
        ("email", "ann at example dot it"),
        ("email", "ann AT the DOT com"),
        ("email", "ann @ example . com"),
        ("email", "ａｎｎ＠ｅｘａｍｐｌｅ．ｃｏｍ"),
        ("email", "annа@еxample.cоm"),
        ("email", "ann\u200b@exam\xadple.com"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "one nine two dot zero dot 2 dot Seven"),
        ("card", "four one one one " + "one " * 11 + "one"),
        ("card", "４１１１ ١١١١ 1l11 111one"),
        ("phone", "plus one two oh two, five five five, zero one four three"),
        ("phone", "+1 (202) five five five‑0143"),
        ("phone", "+49 drei null fünf fünf fünf null eins zwei drei"),
    ],
)
def test_obfuscated_span_maps_to_original_offsets(kind, disguise):
    text = f"İ 😀\u200b two or (dot) so: {disguise}; more at six"
    [span] = find_pii_spans(text)
    assert (span.kind, text[span.start : span.end], span.is_disguised) == (
        kind,
        disguise,
        True,
    )


@pytest.mark.parametrize(
    "text",
    [
        "Look at the dot product, or at the dot on the map.",
        "See us at example.com or at www dot example dot org.",
        "She stared at the dot com bubble, as in 1999 at a dot com fair.",
        "Aim at red dot in the middle, then at blue dot to finish.",
        "We met at noon. One or two came at five point six.",
        "Version 1.2.3, 300.1.1.1, +1 555 and 4111 1111 1111 1112",
        "Привет, это обычный текст.",
    ],
)
def test_clean_text_has_no_false_positives(text):
    assert find_pii_spans(text) == []


def test_reports_both_plain_span_and_enclosing_obfuscated_span():
    assert find_pii_spans("jоhn@example.com") == [
        ("email", 0, 16, True),
        ("email", 2, 16, False),
    ]


def test_handles_edge_case_and_long_texts(docs_of):
    long_text = (
        "a" * 300_000
        + " "
        + "1" * 300_000
        + ".1.1.1 "
        + "a at " * 50_000
        + "; x@example.com"
    )
    docs = with_conflicting_columns(docs_of([*EDGE_CASE_DOCS, (9, long_text)]))
    rows = find_personal_data(docs).collect()
    assert len(rows) == len(EDGE_CASE_DOCS) + 1 and {row.key for row in rows} == {
        "mine"
    }
    spans = [(row.doc_id, *span) for row in rows for span in row.pii_spans]
    assert spans == [(9, "email", len(long_text) - 13, len(long_text), False)]
    assert find_personal_data(docs_of([])).collect() == []


def test_redaction(docs_of):
    docs = docs_of(
        [(1, "Mail jоhn@example.com or ping 192[.]0[.]2[.]1!"), (2, None), (3, "")]
    )
    redacted = dict(redact_personal_data(docs).select("doc_id", "text").collect())
    assert redacted == {1: "Mail <EMAIL> or ping <IP>!", 2: None, 3: ""}


def test_sample_corpus_matches_reference(spark, sample_dir, sample_texts):
    expected = Counter()
    for doc_id, text in sample_texts.items():
        spans = find_reference_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in KINDS)
        expected[
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
                0,
            )
        ] += 1
    assert to_multiset(document_personal_data(spark, sample_dir)) == expected

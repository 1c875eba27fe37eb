"""All addresses and numbers in these tests are synthetic or are examples from the relevant standards."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import collect_sorted_by_id, frame
from thumbscale.llm.pii import find_pii, find_spans, mask_spans, redact_pii


def is_luhn_valid(digits):
    return (
        sum(
            int(char)
            for i, digit in enumerate(digits[::-1])
            for char in str(int(digit) << i % 2)
        )
        % 10
        == 0
    )


REFERENCE_DEFINITIONS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda text, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text, digits: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text, digits: 12 <= len(digits) <= 19 and is_luhn_valid(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text, digits: 9 <= len(digits) <= 15),
}
FRAGMENTS = "a @ . - _ + ( é 0 1 25 300 b.c x@y.z 1.2. 4111111111111111 555-0100 version".split() + [
    " "
]


@settings(max_examples=600, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_linear_scans_match_reference_regexes(text):
    expected = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DEFINITIONS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub(r"\D", "", match[0]))
    ]
    spans = (span for span in find_spans(text) if span["kind"] in REFERENCE_DEFINITIONS)
    actual = [(span["kind"], span["start"], span["end"]) for span in spans]
    assert actual == sorted(expected, key=lambda span: span[1])


@pytest.mark.parametrize(
    ("text", "kinds"),
    [
        ("GB82 WEST 1234 5698 7654 32 EUR", ["iban"]),
        ("GB83 WEST 1234 5698 7654 32", []),
        ("4111 1111 1111 1112", []),
        ("at 2001:db8::8a2e:370:7334.", ["ipv6"]),
        ("at 12:30:45 in std::map", []),
        ("219-09-9999", ["ssn"]),
        ("order 219-09-9999", []),
        ("000-09-9999", []),
        ("Call (202) 555-0143", ["local_phone"]),
        ("Room (202) 555-0143", []),
        ("Call +1 (202) 555-0143", ["phone"]),
        ("4111 1111 1111 1111 and 'me@example.org'", ["card", "email"]),
        ("12345678Z or X-1234567-L", ["dni", "dni"]),
        ("12345678A", []),
        ("serial 12345678Z", []),
        ("2 69 05 49 588 157 80", ["nir"]),
        ("2 69 05 49 588 157 81", []),
    ],
)
def test_detection_uses_checksums_and_context(text, kinds):
    assert [span["kind"] for span in find_spans(text)] == kinds


@pytest.mark.parametrize(
    ("text", "masked"),
    [
        ("4111 1111 1111 1111 12/27", "[EMBEDDED_CARD] 12/27"),
        ("in 2019 4111-1111-1111-1111", "in 2019 [EMBEDDED_CARD]"),
        ("4111111111111111 5555555555554444", "[EMBEDDED_CARD] [EMBEDDED_CARD]"),
        ("3782\xa0822463\xa010005", "[EMBEDDED_CARD]"),
        ("+1 (202) 555-0143 192.0.2.1", "[EMBEDDED_PHONE] [IP]"),
        ("+44 20 7946 0958 2024-01-01", "[EMBEDDED_PHONE] 2024-01-01"),
        ("+1 202 555 0143 4111111111111111", "[EMBEDDED_PHONE] [EMBEDDED_CARD]"),
        (
            "josé.müller@example.org, ann@bücher.example",
            "[INTERNATIONAL_EMAIL], [INTERNATIONAL_EMAIL]",
        ),
        ("请写信给me@example.org谢谢", "请写信给[EMAIL]谢谢"),
        ("to ann [at] example [dot] org.", "to [SPELLED_EMAIL]."),
    ],
)
def test_masks_pii_with_adjacent_numbers_or_alternate_formats(text, masked):
    assert mask_spans(text, find_spans(text)) == masked


@pytest.mark.parametrize(
    "text",
    [
        " ".join(map(str, range(1990, 2030))),
        "4111111111111112 5555555555554445",
        "+12.3456789012 3.14159265358",
        "0.4111111111111111 2024",
        "meet (at) noon",
    ],
)
def test_no_false_positives_on_number_lists_or_plain_words(text):
    assert find_spans(text) == []


def test_context_words_adjust_score():
    assert [
        find_spans(f"{word} 192.0.2.1")[0]["score"]
        for word in ("version", "see", "server")
    ] == [0.5, 0.7, 1.0]


@pytest.mark.parametrize(
    "unit", ["a", "7", "a@", "1.", "+1", "1 ", "a:", "é.", "a(at)"]
)
def test_long_repetitive_input_avoids_quadratic_time(unit):
    assert (
        find_spans(unit * 100_000 + "; x@example.org 1.1.1." + "9" * 5000)[-1]["kind"]
        == "email"
    )


def test_offsets_use_code_points_and_masking_preserves_other_text(spark):
    overlapping = "+378282246310005 or 192.0.2.1@example.org"
    docs = frame(
        spark, ["\U0001f600 é me@example.org!", overlapping, "clean 12", "", None]
    )
    assert [
        tuple(span)[:3] for span in collect_sorted_by_id(find_pii(docs))[0].pii_spans
    ] == [("email", 4, 18)]
    masked = [row.text for row in collect_sorted_by_id(redact_pii(docs))]
    assert masked == [
        "\U0001f600 é [EMAIL]!",
        "[PHONE] or [EMAIL]",
        "clean 12",
        "",
        None,
    ]

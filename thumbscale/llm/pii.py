"""Detect and redact PII: regexes find candidate spans, checksums validate them, and context words adjust the score.

Detection runs map-side with no shuffle, in time linear in the length of each text.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from thumbscale.functions.columns import column
from thumbscale.llm.frames import apply_text_udf, with_struct_fields

MIN_SCORE = 0.5
CONTEXT_CHARS = 48
POSITIVE_CONTEXT_BONUS = 0.3
NEGATIVE_CONTEXT_PENALTY = 0.2

# Context words that suggest a number is a non-personal identifier.
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "version build release isbn sku serial order invoice tracking part model".split()
)
_WORD_PATTERN = re.compile(r"[^\W\d_]+")
_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_SPANS_SCHEMA = (
    "pii_spans array<struct<kind: string, start: bigint, end: bigint, score: double>>"
)


def extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    values = [int(digit) for digit in reversed(digits)]
    return (
        sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10 == 0


def is_card(text: str) -> bool:
    digits = extract_digits(text)
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


def is_iban(text: str) -> bool:
    """Validate an IBAN with the ISO 13616 mod-97 checksum."""
    iban = text.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def is_ipv4(text: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def is_ipv6(text: str) -> bool:
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return sum(map(bool, text.split(":"))) >= 3


def is_phone(text: str) -> bool:
    return 9 <= len(extract_digits(text)) <= 15


def is_ssn(text: str) -> bool:
    area, group, serial = text.split("-")
    return (
        area not in ("000", "666")
        and area < "900"
        and group != "00"
        and serial != "0000"
    )


def is_dni(text: str) -> bool:
    """Validate the mod-23 check letter of a Spanish DNI or NIE. The NIE prefixes X, Y and Z map to 0, 1 and 2."""
    number = extract_digits(text[:-1].translate(str.maketrans("XYZ", "012")))
    return "TRWAGMYFPDXBNJZSQVHLCKE"[int(number) % 23] == text[-1]


def is_nir(text: str) -> bool:
    """Validate the mod-97 key of a French social security number. Corsican departments 2A and 2B map to 19 and 18."""
    digits = extract_digits(text.replace("2A", "19").replace("2B", "18"))
    return 97 - int(digits[:-2]) % 97 == int(digits[-2:])


@dataclass(frozen=True)
class Recognizer:
    """A regex-based detector for one kind of PII.

    ``pattern`` finds leftmost non-overlapping candidates, and only runs on texts that match the cheaper ``gate``
    prefilter. A candidate rejected by the ``confirm`` validator is dropped, and its substrings are not retried.
    If ``lead`` is set, a match must be preceded by a run of those characters and is extended to include it. Matching
    that prefix in the regex itself would take quadratic time.
    A ``fallback`` recognizer catches what the others miss, so its spans are dropped if contained in another span.
    """

    kind: str
    pattern: str
    score: float
    support_words: str
    confirm: Callable[[str], bool] | None = None
    gate: str = "[0-9]"
    lead: str = ""
    fallback: bool = False

    def proposals(self, text: str) -> Iterator[tuple[int, int]]:
        prev_span_end = prev_match_start = 0
        for match in re.finditer(self.pattern, text):
            start, end = match.span()
            if self.lead:
                min_start = max(prev_span_end, prev_match_start)
                prev_match_start = start
                start = min_start + len(text[min_start:start].rstrip(self.lead))
                if start == match.start():
                    continue
            prev_span_end = end
            yield start, end

    def spans(self, text: str) -> Iterator[dict]:
        for start, end in self.proposals(text):
            if self.confirm is None or self.confirm(text[start:end]):
                context = f"{text[max(start - CONTEXT_CHARS, 0) : start]} {text[end : end + CONTEXT_CHARS]}"
                words = set(_WORD_PATTERN.findall(context.lower()))
                has_positive = bool(words.intersection(self.support_words.split()))
                has_negative = bool(words & _NEGATIVE_CONTEXT_WORDS)
                score = min(
                    self.score
                    + POSITIVE_CONTEXT_BONUS * has_positive
                    - NEGATIVE_CONTEXT_PENALTY * has_negative,
                    1.0,
                )
                yield {
                    "kind": self.kind,
                    "start": start,
                    "end": end,
                    "score": round(score, 2),
                }


# Maps each IBAN length to the country codes that use it.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ BY CY DO HU LB PL",
    29: "BR EG QA UA",
    30: "JO KW MU",
    31: "MT",
}
_IBAN_PATTERN = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
)
# Matches a number without separators, or one with the digit grouping and prefix of a major card network.
_CARD_PATTERN = (
    r"[0-9]{13,19}"
    r"|(?:4[0-9]|5[1-5]|2[2-7]|35|6[025])[0-9]{2}(?P<gap>[ \xa0.-])[0-9]{4}(?:(?P=gap)[0-9]{4}){2}"
    r"|3[47][0-9]{2}[ \xa0.-][0-9]{6}[ \xa0.-][0-9]{5}"
)
# Digits and Latin, Greek and Cyrillic letters only. In scripts without spaces, an email match would extend into
# the surrounding sentence.
_ALPHANUMERIC_RANGES = "0-9A-Za-zÀ-ÖØ-öø-ɏΆ-ԯ"
_SPELLED_AT = r"[\[(](?:at|AT)[\])]"
_SPELLED_DOT = r"[\[(](?:dot|DOT)[\])]"

_EMAIL_WORDS = "email mail contact write kontakt courriel correo"
_CARD_WORDS = "card credit debit visa mastercard amex karte carte tarjeta"
_PHONE_WORDS = "phone tel telephone call mobile cell fax telefon téléphone teléfono"
_ADDRESS_WORDS = "ip address host server client login adresse dirección"

# A base score of 0.7 or more meets MIN_SCORE in any context. A base score of 0.3 requires a positive context word.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        0.9,
        _EMAIL_WORDS,
        gate="@",
        lead=_EMAIL_LOCAL_PART_CHARS,
    ),
    Recognizer("ip", r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}", 0.7, _ADDRESS_WORDS, is_ipv4),
    Recognizer("card", r"[0-9](?:[ -]?[0-9])+", 0.7, _CARD_WORDS, is_card),
    Recognizer("phone", r"\+[0-9][ ().0-9-]+[0-9]", 0.7, _PHONE_WORDS, is_phone),
    Recognizer(
        "iban",
        rf"\b(?=[A-Z]{{2}}[0-9])(?:{_IBAN_PATTERN})\b",
        0.8,
        "iban bank account transfer konto compte cuenta",
        is_iban,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        0.6,
        _ADDRESS_WORDS,
        is_ipv6,
        gate=":[0-9A-Fa-f]{0,4}:",
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.5,
        "ssn social security taxpayer",
        is_ssn,
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+().-])(?<![0-9)] )(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{2,8}(?:[ .-][0-9]{2,4}){0,3}(?! ?[0-9])",
        0.3,
        _PHONE_WORDS,
        is_phone,
    ),
    Recognizer(
        "dni",
        r"(?<![\w-])(?:[0-9]|[XYZ]-?)[0-9]{7}-?[A-Z]\b",
        0.5,
        "dni nie nif documento identidad",
        is_dni,
    ),
    Recognizer(
        "nir",
        r"\b[12] ?[0-9]{2} ?(?:0[1-9]|1[0-2]) ?(?:[0-9]{2}|2[AB])(?: ?[0-9]{3}){2} ?[0-9]{2}\b",
        0.5,
        "nir insee sécurité sociale sécu",
        is_nir,
    ),
    # The primary card and phone patterns greedily consume adjacent numbers, such as expiry dates, and fail validation.
    Recognizer(
        "embedded_card",
        rf"\b(?<![0-9][.,])(?:{_CARD_PATTERN})\b",
        0.6,
        _CARD_WORDS,
        is_card,
        fallback=True,
    ),
    Recognizer(
        "embedded_phone",
        r"\+[1-9][0-9]{0,2}(?![0-9]*\.)(?:[ \xa0().-]{0,2}[0-9]){7,12}(?![./-]?[0-9])",
        0.6,
        _PHONE_WORDS,
        is_phone,
        fallback=True,
    ),
    Recognizer(
        "international_email",
        rf"(?<![{_ALPHANUMERIC_RANGES}])[{_ALPHANUMERIC_RANGES}][{_ALPHANUMERIC_RANGES}._%+'-]{{0,63}}@[{_ALPHANUMERIC_RANGES}-]+(?:\.[{_ALPHANUMERIC_RANGES}-]+)+",
        0.8,
        _EMAIL_WORDS,
        gate="@",
        fallback=True,
    ),
    Recognizer(
        "spelled_email",
        rf"\b[\w.%+-]{{1,64}} ?{_SPELLED_AT} ?[\w-]+(?:(?:\.| ?{_SPELLED_DOT} ?)[\w-]+)+",
        0.8,
        _EMAIL_WORDS,
        gate=_SPELLED_AT,
    ),
)


def find_spans(
    text: str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> list[dict]:
    """Return the PII spans in a text, sorted by start offset and then by recognizer order."""
    matched_prefilters = {
        prefilter
        for prefilter in {recognizer.gate for recognizer in recognizers}
        if re.search(prefilter, text)
    }
    spans = (
        span
        for recognizer in recognizers
        if recognizer.gate in matched_prefilters
        for span in recognizer.spans(text)
    )
    fallback_kinds = {
        recognizer.kind for recognizer in recognizers if recognizer.fallback
    }
    accepted_spans, max_end = [], 0
    for span in sorted(
        (span for span in spans if span["score"] >= min_score),
        key=lambda span: span["start"],
    ):
        if span["end"] > max_end or span["kind"] not in fallback_kinds:
            accepted_spans.append(span)
            max_end = max(max_end, span["end"])
    return accepted_spans


def mask_spans(text: str, spans: Sequence[dict]) -> str:
    """Replace sorted spans with placeholders such as ``[EMAIL]``. Overlapping spans merge and use the first kind."""
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
    text_col: str = "text",
) -> DataFrame:
    """Add ``pii_spans``. Each span has a kind, start and exclusive end offsets in code points, and a score up to 1.

    Spans of different kinds may overlap, and spans with the same start follow recognizer order. Null or empty texts
    have no spans. Rows are scanned independently, so duplicate rows get identical spans. An existing ``pii_spans``
    column is replaced.
    """

    def scan(text: str) -> dict:
        return {"pii_spans": find_spans(text, recognizers, min_score)}

    return with_struct_fields(docs, apply_text_udf(scan, _SPANS_SCHEMA, text_col))


def redact_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
    text_col: str = "text",
) -> DataFrame:
    """Mask the spans that :func:`find_pii` detects in the text column. Nulls and texts without PII are unchanged."""

    def redact(text: str) -> dict:
        spans = find_spans(text, recognizers, min_score)
        return {"masked": mask_spans(text, spans) if spans else None}

    masked = apply_text_udf(redact, "masked string", text_col)["masked"]
    return docs.withColumn(text_col, coalesce(masked, column(text_col)))

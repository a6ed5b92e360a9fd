"""PII detection using regex matching, validation and context-based confidence scoring."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from ipaddress import AddressValueError, IPv6Address

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from kilocast.llm.frames import add_computed_columns, sanitize_text

CONTEXT_CHARS = 48
CONTEXT_BONUS = 0.35
NEGATIVE_CONTEXT_PENALTY = 0.3

# Context words that suggest a nearby number is not PII.
NEGATIVE_CONTEXT_WORDS = frozenset(
    {
        "order",
        "invoice",
        "isbn",
        "serial",
        "sku",
        "tracking",
        "version",
        "build",
        "dummy",
    }
)


def _extract_digits(span: str) -> list[int]:
    return [int(char) for char in span if char.isdigit()]


def passes_luhn(digits: Sequence[int]) -> bool:
    """Check that the last digit is a valid Luhn check digit."""
    return (
        sum(digits[-1::-2])
        + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def is_card(span: str) -> bool:
    """Check that the span has 14 to 19 digits and a valid Luhn checksum."""
    digits = _extract_digits(span)
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


def is_ip(span: str) -> bool:
    """Check that every IPv4 octet is at most 255."""
    octets = [octet.lstrip("0") or "0" for octet in span.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def is_ipv6(span: str) -> bool:
    """Check for a valid IPv6 address. Reserved ranges are excluded to avoid matching source code like ``a::b``."""
    try:
        return not IPv6Address(span).is_reserved
    except AddressValueError:
        return False


def is_phone(span: str) -> bool:
    """Check that the span has 10 to 15 digits."""
    return 10 <= len(_extract_digits(span)) <= 15


def is_iban(span: str) -> bool:
    """Check that the span has 15 to 34 characters, ignoring spaces, and a valid ISO 13616 mod-97 checksum."""
    compact = span.replace(" ", "")
    number = "".join(str(int(char, 36)) for char in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def is_routing_number(span: str) -> bool:
    """Validate the 3-7-1 weighted checksum of a US bank routing number."""
    digits = _extract_digits(span)
    return (
        any(digits)
        and sum(weight * digit for weight, digit in zip((3, 7, 1) * 3, digits)) % 10
        == 0
    )


def is_ssn(span: str) -> bool:
    """Check that a US Social Security number is within the issued ranges."""
    area, group, serial = map(int, span.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one PII type.

    ``pattern`` matches non-overlapping candidate spans from left to right, and ``validate`` filters them. A valid span
    starts at ``score``, which is boosted if a ``context`` word is nearby. Spans from ``base`` recognizers are reported
    regardless of score. ``trigger`` is a cheap prefilter regex for skipping texts; it must match within every span.
    """

    kind: str
    pattern: str
    validate: Callable[[str], bool]
    score: float
    context: tuple[str, ...]
    base: bool = False
    trigger: str = "[0-9]"


PHONE_WORDS = (
    "phone",
    "tel",
    "telephone",
    "mobile",
    "call",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
CARD_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "kreditkarte",
    "carte",
    "tarjeta",
)
IP_WORDS = ("ip", "host", "client", "login")

# Countries whose IBANs end with a full four-character group, keyed by group count after the check digits. The count
# is the only way to separate such an IBAN from a short trailing word, commonly "BIC" or "EUR".
FULL_IBAN_GROUPS = {
    3: "BE",
    4: "AT|BA|EE|KZ|LT|LU|MN|XK",
    5: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    6: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    7: "LC",
}
IBAN_PATTERNS = (
    *(
        rf"(?:{countries})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{n}}}"
        for n, countries in FULL_IBAN_GROUPS.items()
    ),
    r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
)

# Possessive quantifiers and (*SKIP) don't change what matches. They keep the search linear on very long runs.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        bool,
        0.8,
        ("email", "mail", "mailto", "contact", "courriel", "correo"),
        base=True,
        trigger="@",
    ),
    Recognizer(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", is_ip, 0.6, IP_WORDS, base=True
    ),
    Recognizer("card", r"[0-9](?:[ -]?[0-9])++", is_card, 0.7, CARD_WORDS, base=True),
    Recognizer(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", is_phone, 0.6, PHONE_WORDS, base=True
    ),
    Recognizer(
        "iban",
        rf"\b(?=[A-Z]{{2}}[0-9])(?:{'|'.join(IBAN_PATTERNS)})\b",
        is_iban,
        0.85,
        ("iban", "bank", "account", "konto", "compte", "cuenta"),
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        is_ssn,
        0.4,
        ("ssn", "social", "security"),
    ),
    Recognizer(
        "routing", r"\b[0-9]{9}\b", is_routing_number, 0.3, ("routing", "aba", "bank")
    ),
    # A parenthesised area code meets the default threshold on its own; plain digit groups need a context word.
    Recognizer(
        "local_phone",
        r"(?<![\w+-])\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}\b",
        is_phone,
        0.5,
        PHONE_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+-])[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4}\b",
        is_phone,
        0.3,
        PHONE_WORDS,
    ),
    # Match card numbers next to an expiry date or security code, where the full digit sequence fails the checksum.
    Recognizer(
        "embedded_card",
        r"\b(?:[2-6][0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}|3[47][0-9]{2}([ -]?)[0-9]{6}\2[0-9]{5})\b",
        is_card,
        0.4,
        (*CARD_WORDS, "cvv", "cvc", "exp"),
        trigger="([0-9][ -]?){15}",
    ),
    Recognizer(
        "ipv6",
        r"\b[0-9A-Fa-f]{4}(?:::?[0-9A-Fa-f]{1,4}){2,7}+(?!:?\w)",
        is_ipv6,
        0.6,
        IP_WORDS,
        trigger="::|(:[0-9A-Fa-f]{1,4}){7}",
    ),
)

SPANS = "spans array<struct<kind: string, start: int, end: int, score: double, base: boolean>>"
_WORD_PATTERN = regex.compile(r"\p{L}+")


def detect_pii(
    docs: DataFrame,
    text_col: str = "text",
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Add a ``spans`` column with the kind, start, end, score and base flag of each PII match in the full text.

    Offsets are in code points, and the end is exclusive. Spans are sorted by start, then by recognizer order.
    Recognizers run independently, so spans of different kinds may overlap. Non-base spans are dropped if they score
    below ``min_score`` or are contained in an earlier span. Null or empty texts have no spans.
    Runs in time linear in the text length, with no shuffle or aggregation.
    """

    def detect_spans(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        triggers = {recognizer.trigger for recognizer in recognizers}
        for texts in batches:
            rows = {
                trigger: pc.indices_nonzero(pc.match_substring_regex(texts, trigger))
                for trigger in triggers
            }
            spans_by_row = [[] for _ in range(len(texts))]
            for recognizer in recognizers:
                for row in rows[recognizer.trigger].to_pylist():
                    spans_by_row[row].extend(
                        _find_valid_spans(texts[row].as_py(), recognizer)
                    )
            yield ([_select_spans(spans, min_score) for spans in spans_by_row],)

    return add_computed_columns(docs, sanitize_text(text_col), detect_spans, SPANS)


def _find_valid_spans(text: str, recognizer: Recognizer) -> Iterator[tuple]:
    for match in regex.finditer(recognizer.pattern, text):
        if recognizer.validate(match[0]):
            start, end = match.span()
            context = f"{text[max(0, start - CONTEXT_CHARS) : start]} {text[end : end + CONTEXT_CHARS]}"
            words = set(_WORD_PATTERN.findall(context.lower()))
            bonus = 0 if words.isdisjoint(recognizer.context) else CONTEXT_BONUS
            penalty = (
                0
                if words.isdisjoint(NEGATIVE_CONTEXT_WORDS)
                else NEGATIVE_CONTEXT_PENALTY
            )
            score = round(min(1.0, max(0.0, recognizer.score + bonus - penalty)), 6)
            yield recognizer.kind, start, end, score, recognizer.base


def _select_spans(spans: list[tuple], min_score: float) -> list[tuple]:
    selected, max_end = [], 0
    for span in sorted(spans, key=lambda span: span[1]):
        _, _, end, score, is_base = span
        if is_base or (score >= min_score and end > max_end):
            selected.append(span)
            max_end = max(max_end, end)
    return selected

"""PII span matching and feature extraction for the PII classifier.

High-confidence spans match strict rules and are always reported. Candidates come from high-recall
patterns, may overlap, and are mostly false positives. Spans never cross a newline, and every
search runs in linear time.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple


class Span(NamedTuple):
    """A PII span of type ``kind``. Offsets are in code points and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


# Also defines the sort order of spans with the same start offset.
KINDS = ("email", "ip", "card", "phone", "iban", "national_id", "birth_date", "secret")

# The email and IP patterns also consume partial matches, to avoid rescanning them at each offset.
HIGH_CONFIDENCE_PATTERNS = {
    "email": re.compile(
        r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"
    ),
    "ip": re.compile(r"[0-9]++(?:(?:\.[0-9]++){3})?"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

AT = r"(?: ?[\[(]at[\])] ?| at | ?@ ?)"
DOT = r"(?: ?[\[(]dot[\])] ?| dot |\.)"
HOST = r"[\w-]{1,63}+"
DATE = r"\d{1,2}[./-]\d{1,2}[./-](?:19|20)\d\d|(?:19|20)\d\d[./-]\d\d[./-]\d\d"

# The first capture group of each pattern is the candidate span.
CANDIDATE_PATTERNS = tuple(
    (kind, re.compile(pattern, re.ASCII))
    for kind, pattern in (
        ("email", rf"(?<![\w.+-])([\w.+-]{{1,64}}+{AT}{HOST}(?:{DOT}{HOST}){{1,4}})"),
        ("ip", r"(?<![\w:])((?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4})\b"),
        ("card", r"\b(\d{13,19}|\d{4}([ .-])\d{4,6}\2\d{4,5}(?:\2\d{4})?)\b"),
        (
            "phone",
            r"(?<![\w+(])(\+?\(?\d{1,5}\)?(?:[ ./-]?\(?\d{2,4}\)?){1,4}[ ./-]?\d{2,4})\b",
        ),
        ("phone", r"((?:\+\d{1,3} )?\(\d{3}\) ?\d{3}-\d{4})\b"),
        ("iban", r"\b([A-Z]{2}\d\d(?: ?[A-Z\d]{4}){3,7}(?: ?\d{1,3})?)\b"),
        ("national_id", r"\b(\d{3}([ -]?)\d\d\2\d{4})\b"),
        ("birth_date", rf"\b({DATE})\b"),
        ("secret", r"(?<![\w+/-])(?=[A-Za-z_+/-]*+\d)([\w+/-]{20,}+={0,2})"),
        ("secret", r"""[:=] ?["']?([^\s"',;]{6,}+)"""),
    )
)
# Any line with a high-confidence span or a candidate matches this, so other lines can be skipped.
PREFILTER_PATTERN = r"[0-9@:=]|[\[(]at[\])]| at [\w-]+(\.[\w-]| ?[\[( ]dot)"

CONTEXT_LENGTH = 32
# Context keywords that indicate each PII type, followed by those that indicate a non-PII value.
CONTEXT_CUES = {
    kind: re.compile(rf"(?i)(?<![a-z])(?:{keywords})(?![a-z])")
    for kind, keywords in {
        "email": "e-?mail|mail|contact|write|reach|courriel|correo",
        "ip": "ip|ipv6|host|client|address|from",
        "card": "card|visa|mastercard|amex|credit|karte|carte|tarjeta",
        "phone": "phone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono",
        "iban": "iban|account|bank|transfer|konto|compte|cuenta",
        "national_id": "ssn|social security|taxpayer|tax id|national id",
        "birth_date": "born|birth|birthday|dob|geboren|née?|nacid[oa]",
        "secret": "token|secret|password|passwd|pwd|key|apikey|bearer|auth|passwort|contraseña",
    }.items()
}
NON_PII_CUE = re.compile(
    r"(?i)(?<![a-z])(?:order|invoice|isbn|serial|tracking|part|ref|version|build|commit|sha\d*|md5|"
    r"checksum|uuid|total|price|pages?|published|updated|time|mac|look|visit|available)(?![a-z])"
)
# Format features, matched against the candidate value.
FORMAT_PATTERNS = tuple(
    map(
        re.compile,
        (
            r"^[0-9A-Fa-f]+$",
            r"^(?:\+|00)",
            r"^0",
            r"\(\d+\)",
            r"^\d{3}[.-]\d{3}[.-]\d{4}$",
            r"^\d{3}-\d\d-\d{4}$",
            rf"^(?:{DATE})",
            r"^\d+(?:\.\d+){3}$",
            r"::|(?:\w{3,4}:){2}",
            r"[\[(]at[\])]|@| dot ",
            r"^(?:AKIA|gh[pousr]_|sk[-_]|xox[abp]-|AIza|eyJ)",
        ),
    )
)
# Context features, matched against the text immediately before and after a candidate.
LEFT_CONTEXT_PATTERNS = tuple(
    map(re.compile, (r"[:=] ?[\"']?$", r"\d[ ./-]$", r"[$€£#] ?$", r"[/._-]$"))
)
RIGHT_CONTEXT_PATTERNS = tuple(map(re.compile, (r"^[ ./,-]\d", r"^[/_(-]|^\.\w")))


def find_high_confidence_spans(line: str) -> Iterator[Span]:
    """Yield valid leftmost matches per PII type. Substrings of invalid matches are not retried."""
    for kind, pattern in HIGH_CONFIDENCE_PATTERNS.items():
        if kind != "email" or "@" in line:
            matches = pattern.finditer(line)
            yield from (
                Span(kind, *match.span())
                for match in matches
                if _is_valid(kind, match[0])
            )


def find_candidate_spans(line: str) -> list[Span]:
    """Return the deduplicated spans that match the candidate patterns."""
    candidates = (
        Span(kind, *match.span(1))
        for kind, pattern in CANDIDATE_PATTERNS
        for match in pattern.finditer(line)
    )
    return list(dict.fromkeys(candidates))


def extract_span_features(line: str, span: Span) -> list[float]:
    """Build a candidate's feature vector from its PII type, format and context."""
    value = line[span.start : span.end]
    left_context = line[max(span.start - CONTEXT_LENGTH, 0) : span.start]
    right_context = line[span.end : span.end + CONTEXT_LENGTH]
    run_lengths = [len(digit_run) for digit_run in re.findall("[0-9]+", value)] or [0]
    return [
        *(kind == span.kind for kind in KINDS),
        *(
            len(value),
            sum(run_lengths),
            len(run_lengths),
            max(run_lengths),
            run_lengths[0],
            run_lengths[-1],
        ),
        *(sum(map(str.isupper, value)), sum(map(str.islower, value)), _entropy(value)),
        _has_valid_checksum(span.kind, value),
        *(bool(pattern.search(value)) for pattern in FORMAT_PATTERNS),
        *(bool(pattern.search(left_context)) for pattern in LEFT_CONTEXT_PATTERNS),
        *(bool(pattern.search(right_context)) for pattern in RIGHT_CONTEXT_PATTERNS),
        *(
            _distance_to_preceding_cue(cue, left_context)
            for cue in (CONTEXT_CUES[span.kind], NON_PII_CUE)
        ),
        bool(CONTEXT_CUES[span.kind].search(right_context)),
    ]


def passes_luhn(number: str) -> bool:
    """Return whether the digits in ``number`` pass the Luhn checksum."""
    digits = reversed(_extract_digits(number))
    return sum(sum(divmod(int(d) << i % 2, 10)) for i, d in enumerate(digits)) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Compute the mod-97 checksum of an IBAN without spaces. A valid IBAN returns 1."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _has_valid_checksum(kind: str, value: str) -> bool:
    if kind == "iban":
        return iban_remainder(value.replace(" ", "")) == 1
    return kind == "card" and passes_luhn(value)


def _is_valid(kind: str, value: str) -> bool:
    match kind:
        case "email":
            return "@" in value
        case "ip":
            return "." in value and all(
                float(octet) <= 255 for octet in value.split(".")
            )
        case "card":
            return 14 <= len(_extract_digits(value)) <= 19 and passes_luhn(value)
        case _:
            return 10 <= len(_extract_digits(value)) <= 15


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _entropy(value: str) -> float:
    return -sum(
        n / len(value) * math.log2(n / len(value)) for n in Counter(value).values()
    )


def _distance_to_preceding_cue(cue: re.Pattern, left_context: str) -> int:
    distances = (
        len(left_context) - match.end() for match in cue.finditer(left_context)
    )
    return min(distances, default=CONTEXT_LENGTH)

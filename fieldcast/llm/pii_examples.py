"""Labelled training data for the PII classifier. All values are synthetic, from a seeded RNG."""

import random
import string
from collections.abc import Iterator
from typing import NamedTuple

from fieldcast.llm.pii_candidates import Span, iban_remainder, passes_luhn

# Each placeholder in a value format is replaced with one random character from its alphabet.
PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "&": string.ascii_lowercase,
    "^": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
}
# Format prefixes that give the generated card number or IBAN a valid checksum.
LUHN, IBAN = "luhn:", "iban:"

CARD_FORMATS = (
    "#" * 16,
    "#### #### #### ####",
    "####-####-####-####",
    "####.####.####.####",
)
DATE_FORMATS = ("0#/1#/19##", "1#.0#.19##", "19##-0#-2#", "200#-1#-0#", "#/#/200#")
DIGEST_FORMATS = ("%" * 32, "%" * 40, "%" * 64, "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%")
TOKEN_FORMATS = (*DIGEST_FORMATS, "*" * 23 + "#", "*" * 39 + "#", "^" * 40)


class LabelledLine(NamedTuple):
    """A line of text annotated with all of its PII spans."""

    line: str
    spans: tuple[Span, ...]


class ExampleSpec(NamedTuple):
    """Value formats (``shapes``) and context templates (``frames``) for one PII type.

    ``kind`` is ``None`` for negative examples.
    """

    kind: str | None
    shapes: tuple[str, ...]
    frames: tuple[str, ...]


EXAMPLE_SPECS = (
    ExampleSpec(
        "email",
        (
            "&&& [at] &&&& [dot] com",
            "&&&.&&&(at)&&&&.org",
            "&&&&# at &&& dot net",
            "&&& @ &&&.de",
        ),
        ("{}", "mail {}", "contact: {}", "write to {}"),
    ),
    ExampleSpec(
        "email", ("&&&&& at &&&&&.com",), ("email {}", "contact: {}", "e-mail: {}")
    ),
    ExampleSpec(
        None,
        ("&&&& at &&&&&.com", "&&&&&& at &&&.org"),
        ("{}", "look {}", "available {}"),
    ),
    ExampleSpec(
        "ip",
        (
            "2001:db8:%%%%:%%%:%%%%:%%:%%%%:%%%%",
            "2001:db8::%%%%:%%%",
            "fe80::%%%%:%%%%:%%:%%%%",
        ),
        ("{}", "from {}", "client {}", "IPv6 address {}"),
    ),
    ExampleSpec(
        None,
        ("1#:##:##", "#:##:##", "#:#:#", "%%:%%:%%:%%:%%:%%"),
        ("{}", "time {}", "from {}"),
    ),
    ExampleSpec(
        "card",
        tuple(LUHN + fmt for fmt in CARD_FORMATS),
        ("{}", "card {}", "{} 12/29", "7 {}"),
    ),
    ExampleSpec(
        "card",
        (*CARD_FORMATS, LUHN + "4" + "#" * 12),
        ("card number {}", "Visa {}", "credit card: {}"),
    ),
    ExampleSpec(
        None,
        (*CARD_FORMATS, "#" * 13, "#" * 18),
        ("{}", "{}", "order {}", "tracking {}", "ISBN {}"),
    ),
    ExampleSpec(
        "phone",
        (
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "+1 (###) ###-####",
            "+## ### ######",
        ),
        ("{}", "{}", "call {}", "tel: {}", "{} 42", "{} (mobile)"),
    ),
    ExampleSpec(
        "phone",
        (
            "0## #######",
            "0# ## ## ## ##",
            "### ### ###",
            "###-####",
            "#" * 10,
            "0###/######",
        ),
        ("phone {}", "Tel. {}", "call me on {}", "mobile: {}", "Telefon {}", "fax {}"),
    ),
    ExampleSpec(
        None,
        (
            "19##-20##",
            "# ### ###",
            "##.###.###",
            "#" * 7,
            "#" * 9,
            "#" * 10,
            "###-####",
            "#####.##",
        )
        + (
            "1##.##.##.1##",
            "3##.###.##.###",
            "## ## ## ##",
            "978-#-###-#####-#",
            "### ### ###",
        ),
        (
            "{}",
            "{}",
            "total {}",
            "invoice {}",
            "${}",
            "pages {}",
            "part no. {}",
            "version {}",
        ),
    ),
    ExampleSpec(
        "iban",
        (
            IBAN + "DE##" + " ####" * 4 + " ##",
            IBAN + "FR" + "#" * 25,
            IBAN + "GB##^^^^" + "#" * 14,
        ),
        ("{}", "IBAN {}", "transfer to {}", "account: {}"),
    ),
    ExampleSpec(
        None, ("XK##" + "^" * 16, "AB## #### #### ####"), ("{}", "serial {}", "ref {}")
    ),
    ExampleSpec(
        "national_id", ("###-##-####",), ("{}", "SSN {}", "social security number {}")
    ),
    ExampleSpec(
        "national_id",
        ("#" * 9, "### ## ####"),
        ("SSN: {}", "taxpayer no. {}", "national id {}"),
    ),
    ExampleSpec(None, ("###-##-####",), ("part {}", "order {}", "ref. {}")),
    ExampleSpec(
        "birth_date",
        DATE_FORMATS,
        ("born {}", "born on {}", "date of birth: {}", "DOB {}", "née {}"),
    ),
    ExampleSpec(None, DATE_FORMATS, ("{}", "on {}", "published {}", "updated: {}")),
    ExampleSpec(
        "secret",
        TOKEN_FORMATS,
        (
            "api_key={}",
            "token: {}",
            'secret = "{}"',
            "Bearer {}",
            "auth_token='{}'",
            'KEY = "{}"',
        ),
    ),
    ExampleSpec(
        "secret",
        ("AKIA#" + "^" * 15, "ghp_#" + "*" * 35, "sk-#" + "*" * 31),
        ("{}", "use {}"),
    ),
    ExampleSpec(
        "secret",
        ("*******#", "&&&&&&##!", "*" * 13 + "#"),
        ("password: {}", 'pwd="{}"'),
    ),
    ExampleSpec(
        None,
        DIGEST_FORMATS,
        ("{}", "commit {}", "sha256: {}", 'checksum = "{}"', "uuid={}", "/img/{}"),
    ),
    ExampleSpec(
        None,
        ("&" * 6, "&" * 9, "&&&&_&&&&&", "&&&&&.&&&&()", "&&&/&&&&&&/v#/&&&&&&&-&&&&"),
        (
            "note: {}",
            "name = {}",
            'mode="{}"',
            "key: {}",
            "token = {}",
            "https://example.org/{}",
        ),
    ),
)


def generate_synthetic_lines(
    per_case: int = 160, seed: int = 0
) -> Iterator[LabelledLine]:
    """Yield lines with PII or hard negatives in random filler, with and without context cues."""
    rng = random.Random(seed)

    def generate_filler_words() -> list[str]:
        return [
            _fill_placeholders("&" * rng.randint(2, 9), rng)
            for _ in range(rng.randrange(5))
        ]

    for spec in EXAMPLE_SPECS * per_case:
        prefix, suffix = rng.choice(spec.frames).split("{}")
        before = " ".join([*generate_filler_words(), prefix])
        after = " ".join([suffix, *generate_filler_words()])
        value = _value(rng.choice(spec.shapes), rng)
        spans = (
            (Span(spec.kind, len(before), len(before + value)),) if spec.kind else ()
        )
        yield LabelledLine(before + value + after, spans)


def _value(fmt: str, rng: random.Random) -> str:
    value = _fill_placeholders(fmt.removeprefix(LUHN).removeprefix(IBAN), rng)
    if fmt.startswith(LUHN):
        return next(
            filter(passes_luhn, (value[:-1] + digit for digit in string.digits))
        )
    if fmt.startswith(IBAN):
        check_digits = 98 - iban_remainder(f"{value[:2]}00{value[4:]}".replace(" ", ""))
        return f"{value[:2]}{check_digits:02}{value[4:]}"
    return value


def _fill_placeholders(fmt: str, rng: random.Random) -> str:
    return "".join(rng.choice(PLACEHOLDER_ALPHABETS.get(char, char)) for char in fmt)

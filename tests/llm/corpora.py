"""Small test corpora. All texts are synthetic, and some are intentionally malformed."""

import random

from fieldcast.sources.tables import create_local_dataframe

FUNCTION_WORDS = ["the", "of", "and", "to", "with"]


def make_clean_text(
    seed, num_words=80, syllables="ba do ki lu me no pa ri so tu ve zi"
):
    """Generate deterministic filler text that resembles a clean document."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        (
            rng.choice(FUNCTION_WORDS)
            if n % 5 == 4
            else "".join(rng.choices(syllable_list, k=3))
        )
        for n in range(num_words)
    )


# Longer than the chunks that tasks process, with a detectable match at the very end.
LONG_TEXT = (
    " ".join(word * 4 for word in make_clean_text("long", 52_000).split())
    + " final words a@b.org"
)

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f "),
    (4, "One"),
    (5, "one TWO"),
    (6, "a a a a"),
    (7, "ÉCOLE école İstanbul ΣΟΦΟΣ é \U0001f600   中文。\x00 x y \u0085"),
    (8, "it's 12,345.6 <|endoftext|>  two  spaces .\n\nNext.\nLine, 'll # $ % \n"),
    (9, "same line\nsame line\n\n \nsame line\r\n- bullet...\n• dot… "),
    (10, make_clean_text(10)),
    (10, make_clean_text(10)),
    (11, make_clean_text(10)),
    (12, make_clean_text(12)),
    (12, make_clean_text("same id")),
    (None, make_clean_text("no id")),
    (None, None),
    (-(2**63), "1234 5678"),
    (2**63 - 1, LONG_TEXT),
]

# Names that collide with operator output or temporary columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    *(
        "report",
        "score",
        "Fingerprint",
        "count",
        "kept",
        "start",
        "length",
        "ids",
        "spans",
    ),
    *(
        "origin",
        "least",
        "is_toxic",
        "_identity_0",
        "_IS_KEPT_0",
        "_origin_0",
        "a.b `c`",
    ),
)


def documents(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` tuples or plain texts, which get IDs from 0."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return create_local_dataframe(spark, rows, "doc_id long, text string")


def to_sorted_tuples(rows):
    return sorted(map(tuple, rows), key=repr)

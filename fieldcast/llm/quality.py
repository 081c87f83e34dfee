"""Rule-based quality filtering, with all thresholds compiled into a single Spark expression.

Requires no Python UDFs or shuffles. Words are split on ASCII whitespace and lines on newlines.
Blank lines are not counted.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from fieldcast.functions.evaluation import with_pushdown_barrier
from fieldcast.llm.corpus import (
    DOC_ID,
    select_document_report,
    text_or_empty,
    unique_column_name,
)

# Common function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be by for from have in is it not of on or that the this to was with
    auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec ce dans de du en est et la le les pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
    """.split())

# TEXT_PATTERNS count matches in the full text; LINE_PATTERNS count matching lines.
TEXT_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_digits": r"[0-9]",
    "n_shouted_words": r"\p{Lu}{2,}+",
}
LINE_PATTERNS = {
    "n_bullet_lines": r"^\s*+[-*•‣◦]\s",
    "n_ellipsis_lines": r"(?s)^.*+(?<=(?:\.\.\.|…)\s{0,3})",
}
WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on the ``count`` metric, or on its ratio to ``per`` if that is set.

    The rule passes when the denominator is zero.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float = 0.0
    at_most: float = float("inf")

    def is_broken(self, counts: Column) -> Column:
        """Return a non-null boolean column that is true if the ``counts`` struct fails the rule."""
        value = try_divide(counts[self.count], counts[self.per] if self.per else lit(1))
        return coalesce(~value.between(self.at_least, self.at_most), lit(False))


# Always applied, regardless of which other rules are configured.
BASE_RULES = (
    QualityRule("too_short", "n_words", at_least=50),
    QualityRule("repeated_words", "n_repeat_words", per="n_words", at_most=0.5),
)
RULES = (
    QualityRule("word_length", "word_chars", per="n_words", at_least=2, at_most=12),
    QualityRule("symbols", "n_symbols", per="n_words", at_most=0.1),
    QualityRule("digits", "n_digits", per="word_chars", at_most=0.3),
    QualityRule("shouting", "n_shouted_words", per="n_words", at_most=0.3),
    QualityRule("stop_words", "n_stop_words", per="n_words", at_least=0.02),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", at_most=0.5),
)


def quality_report(
    rules: Sequence[QualityRule] = RULES, stop_words: Collection[str] = STOP_WORDS
) -> Column:
    """Return a struct column of ``counts``, ``base_failed``, ``kept`` and ``broken_rules``."""

    def evaluate_rules(counts: Column) -> Column:
        failed_rules = _failed_rule_names((*BASE_RULES, *rules), counts)
        return struct(
            counts.alias("counts"),
            (size(_failed_rule_names(BASE_RULES, counts)) > 0).alias("base_failed"),
            (size(failed_rules) == 0).alias("kept"),
            failed_rules.alias("broken_rules"),
        )

    parts = _let(text_or_empty(), _split_words_and_lines)
    return _let(_let(parts, lambda x: _quality_counts(x, stop_words)), evaluate_rules)


def assess_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return ``doc_id``, all counts, ``base_failed``, ``kept`` and ``broken_rules`` for each row.

    ``n_dup_lines`` counts lines that duplicate an earlier line. ``n_repeat_words`` counts the words
    covered by repeated trigrams. Null or empty text has all-zero counts and fails ``too_short``.
    There is no maximum length.
    """
    reports = select_document_report(documents, quality_report(rules, stop_words))
    return reports.select(DOC_ID, "counts.*", "base_failed", "kept", "broken_rules")


def filter_by_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass every rule, preserving all input columns."""
    flag_col = unique_column_name(documents, "is_kept")
    flagged_df = documents.withColumn(
        flag_col, with_pushdown_barrier(quality_report(rules, stop_words)["kept"])
    )
    return flagged_df.where(col(flag_col)).drop(flag_col)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of repeated use in ``body`` or optimizer rewrites."""
    return transform(array(value), body)[0]


def _failed_rule_names(rules: Sequence[QualityRule], counts: Column) -> Column:
    return array_compact(
        array(*(when(rule.is_broken(counts), rule.name) for rule in rules))
    )


def _split_words_and_lines(text: Column) -> Column:
    words = array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return struct(text.alias("text"), words.alias("words"), lines.alias("lines"))


def _quality_counts(parts: Column, stop_words: Collection[str]) -> Column:
    text = parts["text"]
    words = parts["words"]
    lines = parts["lines"]
    stop_word_variants = sorted({*stop_words, *map(str.capitalize, stop_words)})

    def count_matching_lines(pattern: str) -> Column:
        return size(F.filter(lines, lambda line: line.rlike(pattern)))

    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_stop_words": size(
            F.filter(words, lambda word: word.isin(stop_word_variants))
        ),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        **{
            name: regexp_count(text, lit(pattern))
            for name, pattern in TEXT_PATTERNS.items()
        },
        **{
            name: count_matching_lines(pattern)
            for name, pattern in LINE_PATTERNS.items()
        },
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting makes duplicates adjacent, which costs O(n log n) instead of O(n^2). Integers sort much
    faster than strings, so n-grams are first sorted by hash, with the start index packed into the
    low 32 bits. Only n-grams that share a hash are then built as strings and compared.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [
            get(words, start + offset if offset else start)
            for offset in range(WINDOW_WORDS)
        ]

    def encode_key(_: Column, start: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(start)), 32).bitwiseOR(start)

    def decode_key(key: Column) -> Column:
        start = key.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    candidates = _keep_duplicates(
        transform(words, encode_key), lambda key: shiftright(key, 32)
    )
    starts = _keep_duplicates(
        transform(candidates, decode_key), lambda ngram: ngram["words"]
    )["start"]
    covered_indices = transform(
        starts, lambda start: sequence(start, start + WINDOW_WORDS - 1)
    )
    return size(array_distinct(flatten(covered_indices)))


def _keep_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Items must sort by that key first."""

    def filter_sorted(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            prev_key, next_key = (
                key(get(sorted_items, index + offset)) for offset in (-1, 1)
            )
            return (key(item) == prev_key) | (key(item) == next_key)

        return F.filter(sorted_items, is_duplicate)

    return _let(sort_array(items), filter_sorted)

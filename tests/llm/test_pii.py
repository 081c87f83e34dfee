"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import hashlib
import random
import re
import time

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import lit

from fieldcast.llm import queries
from fieldcast.llm.boosting import BoostedTrees
from fieldcast.llm.pii import PiiDetector, standard_detector
from fieldcast.llm.pii_candidates import (
    PREFILTER_PATTERN,
    find_candidate_spans,
    find_high_confidence_spans,
)
from fieldcast.llm.pii_examples import generate_synthetic_lines
from fieldcast.sources.tables import table_path
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, documents, to_sorted_tuples


def digits_of(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    digits = digits_of(value)[::-1]
    luhn_doubled = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    checksum = sum(digits[::2]) + sum(luhn_doubled[digit] for digit in digits[1::2])
    return 14 <= len(digits) <= 19 and checksum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(digits_of(value)) <= 15,
    ),
}


def find_reference_matches(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def generate_random_texts(count):
    rng = random.Random(0)
    fragments = [
        *"..@+- ()_a1:٣",
        "25",
        "256",
        "0000",
        "4111",
        "1.1",
        "b.c",
        " at ",
        " dot ",
        "[at]",
    ]
    return ("".join(rng.choices(fragments, k=rng.randrange(24))) for _ in range(count))


@pytest.fixture(scope="module")
def detector(spark):
    return standard_detector(spark)


def redact(spark, detector, texts):
    redacted_df = detector.redact(documents(spark, texts).coalesce(1))
    return [row.text for row in sorted(redacted_df.collect())]


def test_high_confidence_spans_match_reference_rules():
    for line in generate_random_texts(30_000):
        assert list(find_high_confidence_spans(line)) == find_reference_matches(line)


def test_prefilter_has_no_false_negatives():
    for line in generate_random_texts(30_000):
        assert re.search(PREFILTER_PATTERN, line) or not [
            *find_high_confidence_spans(line),
            *find_candidate_spans(line),
        ]


@pytest.mark.parametrize(
    "motif", ["a", "1", "1.", "1 ", "a@", "+1", "a:", "a.a", "a at "]
)
def test_repetitive_input_is_scanned_in_linear_time(motif):
    line = motif * (100_000 // len(motif)) + " @"
    start_time = time.process_time()
    assert len([*find_high_confidence_spans(line), *find_candidate_spans(line)]) < len(
        line
    )
    assert time.process_time() - start_time < 5


def test_boosted_tree_margins_match_spark_model(spark):
    samples = np.random.default_rng(0).integers(9, size=(300, 3)).astype(float)
    labels = samples[:, 0] + samples[:, 1] % 3 > 5
    estimator = GBTClassifier(maxIter=3, maxDepth=3, seed=0)
    rows = [
        (float(label), Vectors.dense(sample)) for label, sample in zip(labels, samples)
    ]
    model = estimator.fit(
        spark.createDataFrame(rows, ["label", "features"]).coalesce(1)
    )
    expected = [model.predictRaw(features)[1] for _, features in rows[:40]]
    trees = BoostedTrees.fit(spark, estimator, samples, labels)
    assert trees.margins(samples[:40]) == pytest.approx(expected)


def test_uses_context_to_distinguish_pii_from_similar_text(spark, detector):
    digest = "9f8e7d6c5b4a39281706f5e4d3c2b1a098765432"
    cases = {
        f'then token = "{digest}" follows': 'then token = "[SECRET]" follows',
        "please call 030 1234567 today": "please call [PHONE] today",
        "she was born on 03/14/1985 here": "she was born on [BIRTH_DATE] here",
        "ask jane [at] example [dot] org now": "ask [EMAIL] now",
        "pay DE89 3704 0044 0532 0130 00 soon": "pay [IBAN] soon",
        "his SSN is 078-05-1120": "his SSN is [NATIONAL_ID]",
        "seen from 2001:db8::8a2e:7334 again": "seen from [IP] again",
        "4111111111111111 5500005555555559": "[CARD] [CARD]",
        "é\n\U0001f600 10.0.0.1": "é\n\U0001f600 [IP]",
    }
    non_pii_texts = [
        f"fixed in commit {digest} at last",
        "it was published 03/14/1985 at 12:30:45",
        "a total of 12 345 678 for 1990-2005",
        "order 4111111111111112 has version 2.0",
        "look at example.com, note: something",
    ]
    assert redact(spark, detector, [*cases, *non_pii_texts]) == [
        *cases.values(),
        *non_pii_texts,
    ]


def test_precision_and_recall_on_unseen_lines(spark, detector):
    examples = list(generate_synthetic_lines(per_case=50, seed=99))
    rows = detector.find(
        documents(spark, [line for line, _ in examples]).coalesce(1)
    ).collect()
    detected = {
        (row.doc_id, span.start, span.end): span for row in rows for span in row.spans
    }
    expected = {
        (doc_id, span.start, span.end)
        for doc_id, (_, spans) in enumerate(examples)
        for span in spans
    }
    model_detected = {
        location for location, span in detected.items() if not span.is_certain
    }
    assert len(expected & set(detected)) > 0.95 * len(expected)
    assert len(model_detected & expected) > 0.95 * len(model_detected)


def test_overlapping_high_confidence_spans_are_all_reported_and_redacted_once(
    spark, detector
):
    (row,) = detector.find(documents(spark, ["to 1.2.3.4@example.org!"])).collect()
    assert row.spans == [("email", 3, 22, 1, True), ("ip", 3, 10, 1, True)]
    assert row.redacted == "to [EMAIL]!"


def test_redaction_preserves_schema_and_non_pii_text(detector, odd, nothing):
    redacted_df = detector.redact(
        odd.withColumn("n_chars", lit(-1)), length_column="n_chars"
    )
    assert redacted_df.dtypes == [*odd.dtypes, ("n_chars", "int")]
    redacted_text = LONG_TEXT.replace("a@b.org", "[EMAIL]")
    expected = [
        *((*row, -1) for row in EDGE_CASE_ROWS[:-1]),
        (2**63 - 1, redacted_text, len(redacted_text)),
    ]
    actual = redacted_df.select("doc_id", "text", "n_chars").collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)
    assert detector.find(nothing).isEmpty()


def test_fit_without_candidates_raises(spark):
    with pytest.raises(ValueError, match="too few candidates"):
        PiiDetector.fit(spark, [])


def test_report_matches_reference_counts_and_hashes_and_includes_secrets(
    spark, medium_dir
):
    corpus_pdf = pd.read_parquet(table_path(medium_dir, "documents"))
    for row in (
        queries.personal_data_spans(spark, medium_dir)
        .toPandas()
        .merge(corpus_pdf)
        .itertuples()
    ):
        reference_spans = sorted(
            find_reference_matches(row.text), key=lambda span: span[1]
        )
        formatted_spans = ["{}:{}:{}".format(*span) for span in reference_spans]
        counts = [
            sum(span[0] == kind for span in reference_spans) for kind in REFERENCE_RULES
        ]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == counts
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row.spans.split(","))
        assert row.spans.count("secret") == row.text.lower().count('token = "')
        assert re.search(r"\d\d|@", row.text) or not row.spans

"""Detect and redact personally identifiable information (PII).

Candidate spans, which may overlap, are scored by gradient-boosted trees using format and context
features, then filtered by a calibrated threshold per PII kind. Spans that match the strict rules
for email addresses, IPv4 addresses, card numbers and international phone numbers are always
reported. Each document is processed within its partition, so no shuffle is required.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from fieldcast.llm.boosting import BoostedTrees
from fieldcast.llm.calibration import PlattScale, find_precision_threshold
from fieldcast.llm.corpus import TEXT, select_document_report
from fieldcast.llm.pii_candidates import (
    KINDS,
    PREFILTER_PATTERN,
    Span,
    find_candidate_spans,
    find_high_confidence_spans,
    extract_span_features,
)
from fieldcast.llm.pii_examples import LabelledLine, generate_synthetic_lines
from fieldcast.llm.tasks import Columns, map_text_to_struct
from fieldcast.llm.words import Paragraphs

HOLDOUT_INTERVAL = 4
CANDIDATES_PER_BATCH = 4096

REPORT_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long, probability: double, "
    "is_certain: boolean>>, redacted string"
)


@dataclass(frozen=True)
class PiiDetector:
    """PII span classifier using boosted trees, Platt scaling and per-kind probability thresholds."""

    trees: BoostedTrees
    scale: PlattScale
    thresholds: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        spark: SparkSession,
        examples: Iterable[LabelledLine] | None = None,
        *,
        max_examples: int = 50_000,
        precision: float = 0.95,
        seed: int = 0,
    ) -> "PiiDetector":
        """Train on the first ``max_examples`` labelled lines, using synthetic data by default.

        A quarter of the lines is held out to calibrate the probabilities and to find the lowest
        threshold for each kind that meets the target ``precision``.
        """
        examples = generate_synthetic_lines(seed=seed) if examples is None else examples
        lines = list(islice(examples, max_examples))
        line_holdout_mask = (
            np.random.default_rng(seed).integers(HOLDOUT_INTERVAL, size=len(lines)) == 0
        )
        candidates = [
            (extract_span_features(line, span), span in spans, span.kind, is_held_out)
            for (line, spans), is_held_out in zip(lines, line_holdout_mask, strict=True)
            for span in find_candidate_spans(line)
        ]
        if all(is_held_out for *_, is_held_out in candidates):
            raise ValueError("The examples hold too few candidates to learn from.")
        features, labels, kinds, held_out = map(np.array, zip(*candidates, strict=True))
        estimator = GBTClassifier(
            maxIter=10, maxDepth=6, stepSize=0.5, minInstancesPerNode=4, seed=seed
        )
        trees = BoostedTrees.fit(
            spark, estimator, features[~held_out], labels[~held_out]
        )

        margins, labels, kinds = (
            trees.margins(features[held_out]),
            labels[held_out],
            kinds[held_out],
        )
        calibrator = PlattScale.fit(margins, labels)
        probabilities = calibrator.probability(margins)
        thresholds = {
            kind: find_precision_threshold(
                precision, probabilities[kinds == kind], labels[kinds == kind]
            )
            for kind in KINDS
        }
        return cls(trees, calibrator, thresholds)

    def find(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``spans`` and ``redacted`` text (null if no spans) for each row.

        Spans are sorted by start offset, then kind. They may overlap, but candidates fully covered
        by strict rule matches or higher-probability spans are dropped. Null or empty texts have no
        spans.
        """
        return select_document_report(documents, self._report(documents.sparkSession))

    def redact(
        self, documents: DataFrame, length_column: str | None = None
    ) -> DataFrame:
        """Replace PII spans in ``text`` with tags like ``[EMAIL]``, keeping all rows and columns.

        Overlapping spans are merged under the first span's tag. Null texts and texts without PII
        are unchanged. If present, ``length_column`` is set to the new length in code points for
        redacted rows.
        """
        redacted = self._report(documents.sparkSession)["redacted"]
        updates = {TEXT: coalesce(redacted, TEXT)}
        if length_column in documents.columns:
            length = F.length(redacted).cast(documents.schema[length_column].dataType)
            updates[length_column] = coalesce(length, length_column)
        return documents.withColumns(updates)

    def _report(self, spark: SparkSession) -> Column:
        return map_text_to_struct(spark, self._scan, REPORT_SCHEMA)

    def _scan(self, texts: pa.Array) -> Columns:
        lines = Paragraphs.split(texts, "\n")
        matched_indices = np.flatnonzero(
            pc.match_substring_regex(lines.texts, PREFILTER_PATTERN).to_numpy(False)
        )
        spans_by_text = defaultdict(list)
        for line_index, span, *prediction in self._spans(
            lines.texts.take(matched_indices).to_pylist()
        ):
            text_index = lines.owners[matched_indices[line_index]]
            line_start = int(lines.starts[matched_indices[line_index]])
            spans_by_text[text_index].append(
                (span.kind, line_start + span.start, line_start + span.end, *prediction)
            )

        spans = [[]] * len(texts)
        redacted = [None] * len(texts)
        for text_index, text_spans in spans_by_text.items():
            spans[text_index] = sorted(
                text_spans, key=lambda span: (span[1], KINDS.index(span[0]))
            )
            redacted[text_index] = _redact_spans(
                texts[text_index].as_py(), spans[text_index]
            )
        return spans, redacted

    def _spans(self, lines: list[str]) -> Iterator[tuple[int, Span, float, bool]]:
        """Yield ``(line_index, span, probability, is_certain)`` for each detected span."""
        accepted = self._accepted(lines)
        for line_index, line in enumerate(lines):
            covered = bytearray(len(line))
            rule_matches = [
                (1.0, span, True) for span in find_high_confidence_spans(line)
            ]
            model_matches = [
                (*scored_span, False)
                for scored_span in sorted(accepted.get(line_index, ()), reverse=True)
            ]
            for probability, span, is_certain in rule_matches + model_matches:
                if is_certain or 0 in covered[span.start : span.end]:
                    covered[span.start : span.end] = b"\1" * (span.end - span.start)
                    yield line_index, span, probability, is_certain

    def _accepted(self, lines: list[str]) -> dict[int, list[tuple[float, Span]]]:
        accepted = defaultdict(list)
        candidates = (
            (i, span)
            for i, line in enumerate(lines)
            for span in find_candidate_spans(line)
        )
        while batch := list(islice(candidates, CANDIDATES_PER_BATCH)):
            features = np.array(
                [
                    extract_span_features(lines[line_index], span)
                    for line_index, span in batch
                ]
            )
            probabilities = self.scale.probability(self.trees.margins(features))
            for (line_index, span), probability in zip(
                batch, probabilities.tolist(), strict=True
            ):
                if probability > self.thresholds[span.kind]:
                    accepted[line_index].append((probability, span))
        return accepted


@cache
def standard_detector(spark: SparkSession) -> PiiDetector:
    """Return the detector trained on the built-in examples.

    It does not depend on the corpus, so it is trained once per session and cached.
    """
    return PiiDetector.fit(spark)


def _redact_spans(text: str, spans: Iterable[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, *_ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])

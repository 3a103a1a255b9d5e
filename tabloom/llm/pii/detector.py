"""Classify candidate PII spans and redact them in a single scan, with no Python UDFs or shuffle."""

from dataclasses import dataclass
from itertools import compress

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.functions.columns import collection_literal, quoted
from tabloom.llm.arrays import sigmoid
from tabloom.llm.expressions import bind, scan
from tabloom.llm.pii.boosting import BoostedTrees, calibrate_model, fit_boosted_trees
from tabloom.llm.pii.context import ContextWeights, context_hashes
from tabloom.llm.pii.features import span_features
from tabloom.llm.pii.generators import GENERATORS, KINDS, find_candidate_spans

_KIND_INDICES = [KINDS.index(generator.kind) for generator in GENERATORS]


@dataclass(frozen=True)
class Detector:
    """A boosted-tree PII classifier with a probability threshold for each kind of PII.

    The trees use a span's format features and the `context` model's score for the words around it.
    """

    context: ContextWeights
    trees: BoostedTrees
    thresholds: np.ndarray

    def spans(self, text: Column) -> Column:
        """Return the `certain` spans and those the classifier accepts, sorted by start and kind.

        A span that is fully contained in another span is dropped unless it is `certain`.
        """

        def score_span(span: Column) -> Column:
            context_score = self.context.score(context_hashes(span, _kind_index(span)))
            features = F.array_append(span_features(span), context_score)
            probability = 1 / (1 + F.exp(-bind(features, self.trees.margin)))
            return F.struct(
                span.start.alias("start"),
                (-span.end).alias("longest_first"),
                F.when(span.certain, -2.0)
                .otherwise(-probability)
                .alias("surest_first"),
                _kind_index(span).alias("kind_no"),
                span.alias("span"),
            )

        def meets_threshold(scored: Column) -> Column:
            threshold = collection_literal(self.thresholds.tolist(), "array<double>")[
                scored.kind_no
            ]
            return -scored.surest_first >= threshold

        def to_output_span(scored: Column) -> Column:
            return F.struct(
                scored.start.alias("start"),
                scored.kind_no.alias("kind_no"),
                *[
                    scored.span[name].alias(name)
                    for name in ("end", "byte_start", "byte_end")
                ],
                collection_literal(KINDS, "array<string>")[scored.kind_no].alias(
                    "kind"
                ),
                scored.span.certain.alias("certain"),
                F.least(-scored.surest_first, F.lit(1.0)).alias("chance"),
            )

        selected = F.sort_array(
            F.filter(
                F.transform(find_candidate_spans(text), score_span), meets_threshold
            )
        )
        return F.sort_array(
            _drop_contained_spans(
                F.transform(selected, to_output_span), keep_certain=True
            )
        )

    def redacted(self, text: Column) -> Column:
        """Return the text with each detected span replaced by a placeholder such as `<EMAIL>`."""

        def replace_spans(text_bytes: Column, spans: Column) -> Column:
            def build_segment(span: Column, i: Column) -> Column:
                prev_end = F.coalesce(F.get(spans, i - 1).byte_end, F.lit(0))
                gap = F.substring(
                    text_bytes,
                    prev_end + 1,
                    F.greatest(span.byte_start - prev_end, F.lit(0)),
                )
                return F.concat(
                    gap.cast("string"), F.lit("<"), F.upper(span.kind), F.lit(">")
                )

            suffix = F.substr(text_bytes, F.element_at(spans, -1).byte_end + 1).cast(
                "string"
            )
            return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

        def apply_redaction(spans: Column) -> Column:
            redacted_text = bind(
                text.cast("binary"), lambda text_bytes: replace_spans(text_bytes, spans)
            )
            return F.when(F.size(spans) > 0, redacted_text).otherwise(text)

        return bind(
            _drop_contained_spans(self.spans(text), keep_certain=False), apply_redaction
        )


def fit_detector(
    examples: DataFrame, precision: float = 0.98, max_candidates: int = 100_000
) -> Detector:
    """Fit a detector on annotated examples: `text` and its PII `spans` (start, end) in code points.

    A candidate is labelled positive if its intersection over union with an annotated span is at
    least 0.8. Up to `max_candidates` candidates are sampled by hash and fitted in memory: two
    thirds train the context weights and the trees, and the rest are held out for calibration. Each
    kind's threshold is the lowest probability of at least 0.5 at which the held-out candidates
    reach `precision`.
    """
    span = F.col("span")

    def is_match(true_span: Column) -> Column:
        overlap = F.least(span.end, true_span.end) - F.greatest(
            span.start, true_span.start
        )
        return overlap >= 0.8 * (
            F.greatest(span.end, true_span.end) - F.least(span.start, true_span.start)
        )

    sample = (
        examples.select(
            "spans", F.explode(find_candidate_spans(F.col("text"))).alias("span")
        )
        .filter(~span.certain)
        .select(
            F.xxhash64(span).alias("draw"),
            span.generator.alias("generator"),
            span_features(span).alias("x"),
            F.coalesce(F.exists("spans", is_match), F.lit(False)).alias("y"),
            context_hashes(span, _kind_index(span)).alias("context"),
        )
        .orderBy("draw", "y")
        .take(max_candidates)
    )
    if len(sample) < 3:
        raise ValueError("the examples hold too few spans to learn from")
    *columns, contexts = zip(*sample)
    _, generator_indices, x, y = map(np.array, columns)
    held_out = np.arange(len(y)) % 3 == 0
    format_margins = fit_boosted_trees(x[~held_out], y[~held_out], trees=10).margins(
        x[~held_out]
    )
    context = ContextWeights.fit(
        list(compress(contexts, ~held_out)), y[~held_out], format_margins
    )
    x = np.column_stack([x, context.scores(contexts).round(1)])
    trees = calibrate_model(
        fit_boosted_trees(x[~held_out], y[~held_out]), x[held_out], y[held_out]
    )
    probabilities = sigmoid(trees.margins(x))
    kinds = np.array(_KIND_INDICES)[generator_indices]
    kind_masks = (held_out & (kinds == kind_index) for kind_index in range(len(KINDS)))
    thresholds = [
        _threshold(probabilities[mask], y[mask], precision) for mask in kind_masks
    ]
    return Detector(context, trees, np.array(thresholds))


def find_personal_data(
    docs: DataFrame,
    detector: Detector,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the `doc_id` and detected PII `spans` of each row.

    Each span has a `kind`, a probability (`chance`), and zero-based `start` and `end` offsets in
    code points, with `end` exclusive. A span is `certain` if format validation alone identifies
    it: an email address, an IPv4 address, a card number that passes the Luhn check, or an
    international phone number. Spans may overlap.

    Returns one row per input row, including duplicates and rows with a null id. Null or empty
    texts have no spans, and long texts are not truncated. Other columns are ignored, and empty
    input produces an empty result.
    """
    spans = detector.spans(F.col(quoted(text_column)))
    return docs.select(F.col(quoted(id_column)).alias("doc_id"), spans.alias("spans"))


def redact(docs: DataFrame, detector: Detector, text_column: str = "text") -> DataFrame:
    """Replace the spans that `find_personal_data` detects with placeholders for their kinds.

    All rows and columns are preserved. Null texts and texts without spans are unchanged, long
    texts are not truncated, and duplicate rows are redacted identically. Empty input produces an
    empty result.
    """
    return docs.withColumn(text_column, detector.redacted(F.col(quoted(text_column))))


def _kind_index(span: Column) -> Column:
    return collection_literal(_KIND_INDICES, "array<int>")[span.generator]


def _threshold(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    for cutoff in [0.5, *np.unique(probabilities[probabilities > 0.5])]:
        selected_labels = labels[probabilities >= cutoff]
        if selected_labels.sum() >= precision * len(selected_labels):
            return float(cutoff)
    return 1.0


def _drop_contained_spans(spans: Column, keep_certain: bool) -> Column:
    """Drop spans that are contained in an earlier span. The input must be sorted by start."""

    def filter_spans(sorted_spans: Column) -> Column:
        def should_keep(max_ends: Column, span: Column, i: Column) -> Column:
            is_uncontained = (i == 0) | (span.end > F.get(max_ends, i - 1))
            return is_uncontained | span.certain if keep_certain else is_uncontained

        return bind(
            scan(sorted_spans["end"], F.greatest),
            lambda max_ends: F.filter(
                sorted_spans, lambda span, i: should_keep(max_ends, span, i)
            ),
        )

    return bind(spans, filter_spans)

"""Detect and redact PII with boosted trees over candidate spans, using only DataFrame functions.

Strict patterns for email addresses, IP addresses, card numbers and phone numbers produce base spans, which are
always kept. Loose patterns generate many more candidates. The trees score each candidate on its format and context,
Platt scaling converts the score to a probability, and per-kind thresholds tuned on a holdout set select the spans
to add.

Detection is a single column expression, so it needs no Python worker, shuffle or key column.
"""

import codecs
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    array_sort,
    coalesce,
    col,
    concat,
    decode,
    element_at,
    encode,
    exists,
    exp,
    explode,
    format_string,
    greatest,
    length,
    lit,
    nullif,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
)

from orderloom.llm.boosting import BoostedTrees
from orderloom.llm.corpus import text_or_empty
from orderloom.llm.expressions import let, prefix_scan, deterministic_uniform
from orderloom.llm.fitting import bounded_sample, sigmoid, minimise
from orderloom.llm.pii_examples import generate_annotated_examples
from orderloom.llm.pii_spans import (
    KINDS,
    find_base_spans,
    find_candidate_spans,
    features,
    prefilter_text,
)
from orderloom.llm.scratch import Scratch

MAX_TRAINING_CANDIDATES = 100_000
TARGET_PRECISION = 0.98
_NUM_SYNTHETIC_EXAMPLES = 6_000
_HOLDOUT_FRACTION = 0.3


def _fit_platt_scaling(log_odds: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the slope and intercept that calibrate raw log-odds (Platt, 1999)."""
    positives = labels.sum()
    targets = np.where(
        labels, (positives + 1) / (positives + 2), 1 / (len(labels) - positives + 2)
    )
    inputs = np.column_stack([log_odds, np.ones(len(log_odds))])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = inputs @ params
        return (
            np.sum(np.logaddexp(0, logits) - targets * logits),
            (sigmoid(logits) - targets) @ inputs,
        )

    return minimise(objective, 2)


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold of at least 0.5 that achieves ``precision``."""
    for threshold in np.unique(np.append(probabilities[probabilities > 0.5], 0.5)):
        selected_labels = labels[probabilities >= threshold]
        if selected_labels.sum() >= precision * len(selected_labels):
            return float(threshold)
    return 1.0


def _max_preceding_ends(spans: Column) -> Column:
    """Return the maximum end offset before each of the sorted ``spans``, followed by the overall maximum."""
    return array_prepend(
        prefix_scan(spans["end"], lambda left, right: greatest(left, right)), 0
    )


@dataclass(frozen=True)
class PiiModel:
    """PII span classifier with boosted ``trees``, Platt ``calibration`` and per-kind ``thresholds``."""

    trees: BoostedTrees
    calibration: tuple[float, float]
    thresholds: tuple[float, ...]

    @classmethod
    def built_in(cls, spark: SparkSession) -> "PiiModel":
        """Fit the default model on synthetic sentences. The result is deterministic."""
        return cls.fit(generate_annotated_examples(spark, _NUM_SYNTHETIC_EXAMPLES))

    @classmethod
    def fit(
        cls,
        annotated: DataFrame,
        precision: float = TARGET_PRECISION,
        max_candidates: int = MAX_TRAINING_CANDIDATES,
    ) -> "PiiModel":
        """Fit on at most ``max_candidates`` candidates from rows with ``text`` and ground-truth ``spans``.

        A candidate is positive if it matches a span on ``kind``, ``start`` and ``end``. 30% of texts are held out
        for calibration and for tuning each kind's threshold to the target ``precision``.
        """
        candidates = annotated.select(
            "spans",
            (deterministic_uniform(text_or_empty()) < _HOLDOUT_FRACTION).alias(
                "held_out"
            ),
            explode(find_candidate_spans(text_or_empty())).alias("candidate"),
        )
        candidate = col("candidate")

        def matches_candidate(span: Column) -> Column:
            same_offsets = (span["start"] == candidate["start"]) & (
                span["end"] == candidate["end"]
            )
            return same_offsets & (span["kind"] == lit(list(KINDS))[candidate["kind"]])

        label = (
            coalesce(exists("spans", matches_candidate), lit(False))
            .cast("int")
            .alias("label")
        )
        with Scratch(annotated.sparkSession, "pii") as scratch:
            examples = scratch.store(
                candidates.select(
                    "held_out", candidate, label, features(candidate).alias("features")
                )
            )
            examples = bounded_sample(examples, max_candidates, "candidate")
            training_rows = sorted(
                examples.filter(~col("held_out")).select("features", "label").collect()
            )
            if not training_rows:
                raise ValueError(
                    "the annotated texts hold too few candidates to learn from"
                )
            trees = BoostedTrees.fit(*map(np.array, zip(*training_rows)))
            scored = examples.filter("held_out").select(
                candidate["kind"], trees.log_odds(col("features")), "label"
            )
            kinds, log_odds, labels = (
                np.array(sorted(scored.collect())).reshape(-1, 3).T
            )
        slope, intercept = (
            _fit_platt_scaling(log_odds, labels) if len(log_odds) else (1, 0)
        )
        probabilities = sigmoid(slope * log_odds + intercept)
        kind_masks = (kinds == kind for kind in range(len(KINDS)))
        thresholds = (
            _select_threshold(probabilities[mask], labels[mask], precision)
            for mask in kind_masks
        )
        return cls(trees, (float(slope), float(intercept)), tuple(thresholds))

    def spans(self, text: Column) -> Column:
        """Return all PII spans in a text of any length. Null or empty text has no spans.

        Each span has ``start``, ``end`` (code points, end exclusive), ``kind``, ``is_base`` and ``confidence``. Spans
        are sorted by start, then by kind in :data:`KINDS` order. A predicted span contained in another span is
        dropped. For identical offsets, base spans take precedence, followed by the highest confidence.
        """
        slope, intercept = self.calibration

        def to_sortable_span(
            match: Column, is_base: bool, confidence: Column
        ) -> Column:
            sort_key = (
                match["start"].alias("start"),
                -match["end"],
                lit(not is_base).alias("is_added"),
                -confidence,
            )
            payload = (match[name].alias(name) for name in ("kind", "end"))
            return struct(*sort_key, *payload, confidence.alias("confidence"))

        def score_candidate(candidate: Column) -> Column:
            confidence = 1 / (
                1
                + exp(
                    -slope * let(features(candidate), self.trees.log_odds) - intercept
                )
            )
            return let(
                confidence, lambda score: to_sortable_span(candidate, False, score)
            )

        def select_spans(text: Column) -> Column:
            thresholds = lit(list(self.thresholds))
            predicted = transform(find_candidate_spans(text), score_candidate)
            predicted = F.filter(
                predicted, lambda span: span["confidence"] >= thresholds[span["kind"]]
            )
            base_spans = transform(
                find_base_spans(text),
                lambda match: to_sortable_span(match, True, lit(1.0)),
            )
            return sort_array(concat(base_spans, predicted))

        def drop_nested(spans: Column) -> Column:
            def filter_spans(max_ends: Column) -> Column:
                return F.filter(
                    spans,
                    lambda span, index: ~span["is_added"]
                    | (span["end"] > max_ends[index]),
                )

            return let(_max_preceding_ends(spans), filter_spans)

        def to_output(span: Column) -> Column:
            fields = {
                "kind": lit(list(KINDS))[span["kind"]],
                "start": span["start"],
                "end": span["end"],
                "is_base": ~span["is_added"],
                "confidence": span["confidence"],
            }
            return struct(*(value.alias(name) for name, value in fields.items()))

        def compare_spans(left: Column, right: Column) -> Column:
            return coalesce(
                nullif(left["start"] - right["start"], lit(0)),
                left["kind"] - right["kind"],
            )

        return transform(
            array_sort(
                let(let(prefilter_text(text), select_spans), drop_nested), compare_spans
            ),
            to_output,
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Add ``spans`` and a ``redacted`` copy of ``text`` with each span replaced by its kind, e.g. ``[EMAIL]``.

        Null text is treated as empty. Rows are processed independently, so duplicates and null ids are preserved.
        Existing ``spans`` and ``redacted`` columns are overwritten and all others are kept. Empty input produces
        empty output.
        """
        with_spans = docs.withColumn("spans", self.spans(text_or_empty()))
        return with_spans.withColumn(
            "redacted", _replace_spans(text_or_empty(), col("spans"))
        )


def _replace_spans(text: Column, spans: Column) -> Column:
    """Replace ``spans`` with placeholders.

    UTF-32 gives constant-time access to a code point, whereas UTF-8 needs a scan from the start for every lookup.
    """

    def build_redacted_text(inputs: Column) -> Column:
        content = inputs["content"]
        max_ends = inputs["reach"]

        def decode_slice(start: Column, end: Column) -> Column:
            with_bom = concat(
                lit(codecs.BOM_UTF32_BE),
                substring(content, 4 * start + 1, 4 * (end - start)),
            )
            return decode(with_bom, "UTF-32")

        def redact_segment(span: Column, index: Column) -> Column:
            tag = when(
                span["end"] > max_ends[index],
                format_string("[%s]", upper(span["kind"])),
            ).otherwise("")
            return concat(decode_slice(max_ends[index], span["start"]), tag)

        suffix = decode_slice(element_at(max_ends, -1), shiftright(length(content), 2))
        return concat(array_join(transform(spans, redact_segment), ""), suffix)

    inputs = struct(
        encode(text, "UTF-32").alias("content"),
        _max_preceding_ends(spans).alias("reach"),
    )
    return when(size(spans) == 0, text).otherwise(let(inputs, build_redacted_text))

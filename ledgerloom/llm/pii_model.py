"""Trains and calibrates the PII span classifier on a bounded sample."""

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.errors import MissingInputError
from ledgerloom.llm.additive_model import sigmoid
from ledgerloom.llm.boosted_trees import (
    BoostedTrees,
    fit_boosted_trees,
    fit_platt_scaling,
)
from ledgerloom.llm.corpus import bounded_sample
from ledgerloom.llm.pii_candidates import (
    KINDS,
    CANDIDATE_GENERATORS,
    feature_array,
    matches,
)
from ledgerloom.llm.pii_examples import generate_examples
from ledgerloom.session import create_summary_df
from ledgerloom.storage.scratch import scratch_scope, stage

_EXAMPLE_SCHEMA = "text string, spans array<struct<kind string, start int, end int>>"


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees with Platt scaling (`slope`, `shift`) and a probability threshold per kind."""

    trees: BoostedTrees
    slope: float
    shift: float
    thresholds: dict[str, float]


def fit_span_model(
    examples: DataFrame,
    target_precision: float = 0.98,
    max_training_spans: int = 50_000,
) -> SpanModel:
    """Fit a classifier to rows of `text` and their ground-truth `spans` (`kind`, `start`, `end`).

    Samples at most `max_training_spans` candidates and trains the trees on two thirds of them. The
    rest are held out for calibration and for selecting each kind's threshold: the lowest value of
    at least 0.5 that reaches `target_precision` on the holdout set.
    """
    match_condition = "t.kind = span.kind AND t.start = span.start AND t.end = span.end"
    candidates = examples.selectExpr(
        "spans", f"explode({matches(CANDIDATE_GENERATORS)}) AS span"
    ).selectExpr(
        "xxhash64(span) AS identity",
        "span.kind",
        f"{feature_array()} AS features",
        f"coalesce(exists(spans, t -> {match_condition}), false) AS label",
    )
    with scratch_scope(examples.sparkSession):
        sample = bounded_sample(stage(candidates), max_training_spans).collect()
    if not sample:
        raise MissingInputError("The examples hold no candidate span to learn from")
    span_hashes, kinds, features, labels = map(np.array, zip(*sample))
    held_out = span_hashes % 3 == 0

    trees = fit_boosted_trees(features[~held_out], labels[~held_out])
    kinds, labels, log_odds = (
        kinds[held_out],
        labels[held_out],
        trees.log_odds(features[held_out]),
    )
    slope, shift = fit_platt_scaling(log_odds, labels)
    scores = sigmoid(slope * log_odds + shift)
    thresholds = {
        kind: _select_threshold(
            scores[kinds == kind], labels[kinds == kind], target_precision
        )
        for kind in KINDS
    }
    return SpanModel(trees, slope, shift, thresholds)


@lru_cache(maxsize=1)
def default_span_model(spark: SparkSession) -> SpanModel:
    """Return a model trained on synthetic examples of common PII formats.

    A model trained on annotated text from the target corpus will perform better.
    """
    with scratch_scope(spark):
        return fit_span_model(
            stage(create_summary_df(spark, generate_examples(), _EXAMPLE_SCHEMA))
        )


def _select_threshold(
    scores: np.ndarray, labels: np.ndarray, target_precision: float
) -> float:
    for threshold in [0.5, *np.unique(scores[scores > 0.5])]:
        selected_labels = labels[scores >= threshold]
        if selected_labels.sum() >= target_precision * len(selected_labels):
            return float(threshold)
    return 1.0

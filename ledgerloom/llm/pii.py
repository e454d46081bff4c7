"""Detects and redacts PII with fixed rules and a boosted-tree span classifier.

High-recall patterns generate candidate spans, the trees score each by its format and context, and
a calibrated threshold per kind filters them. The trees are compiled into the query, so detection is
a single Spark SQL projection: no Python runs on the executors and nothing is shuffled.
"""

from pyspark.sql import DataFrame

from ledgerloom.functions.sql import let, literal, literals, with_sql_columns
from ledgerloom.llm.pii_candidates import (
    FIXED_RULES,
    CANDIDATE_GENERATORS,
    feature_array,
    matches,
)
from ledgerloom.llm.pii_model import SpanModel, default_span_model


def find_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Add the detected PII `spans` and the `redacted` text, with each span replaced by `<kind>`.

    A span has `start` and `end` in code points (`end` exclusive), `kind`, `by_rule` and `score`.
    Spans are sorted by `start`. Rule-based spans are always kept, even if they overlap. A model
    span is dropped if an overlapping span is rule-based, scores higher, or ties and sorts earlier.

    Rows are processed independently, so null and duplicate ids have no effect. Null text has no
    spans and stays null, and empty input returns no rows. Extra columns pass through unless their
    names collide with an output column.
    """
    model = model or default_span_model(docs.sparkSession)
    detected_spans = f"sort_array(concat({_detect_spans_by_rule()}, {_detect_spans_by_model(model)}))"
    docs_with_spans = with_sql_columns(
        docs, spans=let(_resolve_overlaps_sql(), found=detected_spans)
    )
    return with_sql_columns(
        docs_with_spans, redacted=f"IF(size(spans) = 0, text, {_redact_sql()})"
    )


def _as_span(by_rule: bool, score: str) -> str:
    span_fields = "span.start AS start, span.end AS end, span.kind AS kind"
    return f"struct({span_fields}, {by_rule} AS by_rule, {score} AS score)"


def _detect_spans_by_rule() -> str:
    when_clauses = " ".join(
        f"WHEN '{rule.kind}' THEN {rule.valid}" for rule in FIXED_RULES
    )
    valid_spans = (
        f"filter({matches(FIXED_RULES)}, span -> CASE span.kind {when_clauses} END)"
    )
    return f"transform({valid_spans}, span -> {_as_span(True, '1D')})"


def _detect_spans_by_model(model: SpanModel) -> str:
    log_odds = let(model.trees.as_sql("features"), features=feature_array())
    score = f"1 / (1 + exp(-({literal(model.slope)} * {log_odds} + {literal(model.shift)})))"
    scored_spans = (
        f"transform({matches(CANDIDATE_GENERATORS)}, span -> {_as_span(False, score)})"
    )
    thresholds = literals(value for pair in model.thresholds.items() for value in pair)
    return f"filter({scored_spans}, span -> span.score >= map({thresholds})[span.kind])"


def _resolve_overlaps_sql() -> str:
    """Build SQL that resolves overlaps in the sorted span array `found` by priority.

    A sweep line over starts and ends counts the spans that start before each span ends. Of those,
    the ones sorted after it overlap it. A generator's own matches never overlap, so there are
    fewer comparisons per span than generators.
    """
    boundaries = (
        "sort_array(flatten(transform(found, (span, n) -> array("
        "struct(span.start AS place, true AS opens, n AS n), "
        "struct(span.end AS place, false AS opens, n AS n)))))"
    )
    ranked_boundaries = f"transform({boundaries}, (border, rank) -> struct(border AS border, rank AS rank))"
    priority = "IF(found[{0}].by_rule, 2D, found[{0}].score)".format
    lower_priority_indices = let(
        "transform(array_remove(sequence(own, ending.rank - earlier_ends - 1), own), "
        f"rival -> IF({priority('own')} >= {priority('rival')}, rival, own))",
        own="ending.border.n",
    )
    return let(
        "transform(array_except(transform(found, (span, n) -> n), dropped), n -> found[n])",
        endings=f"filter({ranked_boundaries}, step -> NOT step.border.opens)",
        losers=f"flatten(transform(endings, (ending, earlier_ends) -> {lower_priority_indices}))",
        dropped="filter(losers, n -> NOT found[n].by_rule)",
    )


def _redact_sql() -> str:
    """Build SQL that redacts `spans` from `text`, merging overlaps under the first span's kind.

    With starts and ends sorted separately, unredacted text runs from the n-th end to the next start.
    """
    segment = (
        "IF(span.start < ends[n], '', "
        "array_join(slice(signs, ends[n] + 1, span.start - ends[n]), '')"
        " || '<' || span.kind || '>')"
    )
    return let(
        f"array_join(transform(spans, (span, n) -> {segment}), '') "
        "|| substring(text, element_at(ends, -1) + 1)",
        signs="split(text, '')",
        ends="array_prepend(sort_array(spans.end), 0)",
    )

"""Identifies documents that are mostly content by classifying each line in context.

A conditional random field (CRF) labels every line as content or boilerplate. It is trained on the
corpus with weak supervision: heuristic rules label the unambiguous lines, and the CRF learns its
feature and transition weights from them. Manual labels can be used instead of the rules.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerloom.functions.sql import identifier
from ledgerloom.llm.arrays import (
    CAPITALS,
    DIGITS,
    SYMBOLS,
    Lines,
    Words,
    to_binary_array,
    segment_sums,
)
from ledgerloom.llm.corpus import (
    Columns,
    bounded_sample,
    map_texts,
    sample_by_hash,
    with_text_columns,
)
from ledgerloom.llm.crf import UNKNOWN, ChainCrf, fit_crf
from ledgerloom.storage.scratch import scratch_scope, stage

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30

# Prior weight (log-odds of content) of each line feature. Feature values range from 0 to 1.
PRIOR_WEIGHTS = {
    "has_words": 1.0,
    "length": 1.0,
    "ends_sentence": 1.0,
    "fragment": -3.0,
    "symbols": -10.0,
    "capitals": -5.0,
    "exclamations": -2.0,
    "digits": -5.0,
    "echoes": -8.0,
    "repeated": -4.0,
    "notice": -5.0,
}
PRIOR = ChainCrf(np.array(list(PRIOR_WEIGHTS.values())), 0.5 * np.eye(2))

# Phrases typical of legal notices and site navigation.
_BOILERPLATE_PATTERN = (
    r"(?i)©|all rights reserved|(licensed|released) under|privacy policy|terms of (use|service)"
    r"|uses? cookies|click here|read more|sign (in|up)\b|subscribe to|skip to content"
)
_MAX_BOILERPLATE_WORDS = 30
_CHAIN_LINES = 32

_ASSESSMENT_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean, content_share double, "
    "line_is_content array<boolean>"
)


def assess_document_quality(
    docs: DataFrame, model: ChainCrf | None = None, min_content_share: float = 0.5
) -> DataFrame:
    """Add quality metrics, per-line labels and a `kept` flag to each row.

    A text is rejected as `base_failed` if it has fewer than 20 words or if over 30% of them are in
    8-word windows repeated within the text. Otherwise it is kept if its `content_share`, the
    fraction of its words in content lines, is at least `min_content_share`. The metrics are
    `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` and `n_repeat_words`; the labels are in
    `line_is_content`.

    If no `model` is given, one is fitted to the documents. Rows are scored independently without a
    shuffle, so null and duplicate ids have no effect. A null or empty text has no words and is
    rejected, and an empty input returns no rows. Extra columns pass through unless their names
    collide with an output column.
    """
    model = model or fit_line_model(docs)

    def assess_batch(texts: pa.Array) -> Columns:
        words = Words(texts)
        lines = Lines(texts, words)
        is_content = model.viterbi(
            _as_matrix(_extract_line_features(lines)), lines.offsets
        )
        content_words = segment_sums(lines.words.counts * is_content, lines.offsets)
        content_share = content_words / np.maximum(words.counts, 1)
        n_repeat_words = words.count_repeated(REPEAT_WINDOW)
        base_failed = (words.counts < MIN_WORDS) | (
            100 * n_repeat_words > MAX_REPEAT_PERCENT * words.counts
        )
        return {
            "n_words": words.counts,
            "word_chars": words.count_characters(),
            "n_symbols": words.count_bytes(SYMBOLS),
            "n_dup_lines": segment_sums(lines.repeated, lines.offsets),
            "n_repeat_words": n_repeat_words,
            "base_failed": base_failed,
            "kept": ~base_failed & (content_share >= min_content_share),
            "content_share": content_share,
            "line_is_content": pa.ListArray.from_arrays(lines.offsets, is_content),
        }

    return with_text_columns(docs, assess_batch, _ASSESSMENT_SCHEMA)


def fit_line_model(
    docs: DataFrame, sample_size: int = 4000, labels_column: str | None = None
) -> ChainCrf:
    """Fit a CRF on at most `sample_size` sequences of up to 32 lines, from about as many documents.

    Args:
        labels_column: An array column with one label per line: 1 for content, 0 for boilerplate,
            null for unknown. Heuristic rules label the documents where the column is null, or all
            documents if no column is given.
    """
    labels_expr = (
        f"CAST({identifier(labels_column) if labels_column else 'NULL'} AS array<int>)"
    )

    def build_training_sequences(batch: pa.RecordBatch) -> Columns:
        lines = Lines(batch["text"], Words(batch["text"]))
        features = _extract_line_features(lines)
        labels = _label_by_rule(features)
        sequence_offsets = [0]
        for (start, end), manual_labels in zip(
            pairwise(lines.offsets), batch["given"].to_pylist()
        ):
            sequence_offsets += [*range(start + _CHAIN_LINES, end, _CHAIN_LINES), end]
            if manual_labels is not None:
                labels[start:end] = list(_align_labels(manual_labels, end - start))
        return {
            "features": to_binary_array(
                _as_matrix(features).ravel(), np.array(sequence_offsets) * len(features)
            ),
            "labels": to_binary_array(labels, np.array(sequence_offsets)),
        }

    with scratch_scope(docs.sparkSession):
        texts = docs.selectExpr(
            "doc_id", "coalesce(text, '') AS text", f"{labels_expr} AS given"
        )
        sampled = sample_by_hash(texts, sample_size)
        sequences = stage(
            map_texts(
                sampled, build_training_sequences, "features binary, labels binary"
            )
        )
        rows = bounded_sample(sequences, sample_size).collect()
    n_features = len(PRIOR_WEIGHTS)
    return fit_crf(
        [
            (np.frombuffer(x).reshape(-1, n_features), np.frombuffer(y, np.int8))
            for x, y in rows
        ],
        PRIOR,
    )


def _align_labels(labels: list[int | None], n_lines: int) -> Iterator[int]:
    for i in range(n_lines):
        yield labels[i] if i < len(labels) and labels[i] in (0, 1) else UNKNOWN


def _as_matrix(features: dict[str, np.ndarray]) -> np.ndarray:
    return np.column_stack([features[name] for name in PRIOR_WEIGHTS]).clip(0, 1)


def _extract_line_features(lines: Lines) -> dict[str, np.ndarray]:
    words = lines.words
    n_words = np.maximum(words.counts, 1)
    n_characters = np.maximum(words.count_characters(), 1)
    last_chars = pc.utf8_slice_codeunits(
        pc.utf8_rtrim(lines.texts, " \t\r\"')]”’»"), -1
    )
    ends_sentence = np.asarray(pc.is_in(last_chars, pa.array(list(".!?…。！？"))))
    is_notice = words.counts <= _MAX_BOILERPLATE_WORDS
    is_notice[is_notice] = np.asarray(
        pc.match_substring_regex(lines.texts.filter(is_notice), _BOILERPLATE_PATTERN)
    )
    return {
        "has_words": words.counts > 0,
        "length": np.log1p(words.counts) / np.log(50),
        "ends_sentence": ends_sentence,
        "fragment": (words.counts > 0) & (words.counts <= 3) & ~ends_sentence,
        "symbols": words.count_bytes(SYMBOLS) / n_words,
        "capitals": np.maximum(words.count_bytes(CAPITALS) - 1, 0) / n_characters,
        "exclamations": words.count_bytes(b"!") / n_words,
        "digits": words.count_bytes(DIGITS) / n_characters,
        # Scaled to reach 1 when every word is doubled, which never happens in normal prose.
        "echoes": 2 * words.count_echoes() / n_words,
        "repeated": lines.repeated,
        "notice": is_notice,
    }


def _label_by_rule(features: dict[str, np.ndarray]) -> np.ndarray:
    """Label lines heuristically: 1 for clear prose, 0 for clear boilerplate, else `UNKNOWN`."""
    noise_signals = [
        1.5 * features["symbols"],
        features["capitals"],
        features["digits"],
        features["echoes"] / 2,
    ]
    noise_score = np.max(noise_signals, axis=0)
    is_boilerplate = (
        (noise_score >= 0.55)
        | features["repeated"]
        | features["notice"]
        | features["fragment"]
    )
    is_content = (noise_score <= 0.2) & (features["length"] >= 0.4)
    return np.select([is_boilerplate, is_content], [0, 1], UNKNOWN).astype(np.int8)

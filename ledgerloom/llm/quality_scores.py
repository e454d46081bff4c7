"""An interpretable quality classifier: an additive model over document-level text statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.additive_model import AdditiveModel, fit_additive_model
from ledgerloom.llm.arrays import CAPITALS, DIGITS, SYMBOLS, Lines, Words, segment_sums
from ledgerloom.llm.corpus import Columns, bounded_sample, map_texts, select_texts
from ledgerloom.shipping import ship_library
from ledgerloom.storage.scratch import stage

FEATURES = (
    "words",
    "word_length",
    "words_per_line",
    "short_words",
    "long_words",
    "symbols",
    "exclamations",
    "full_stops",
    "commas",
    "capitals",
    "digits",
    "echoed_words",
    "repeated_words",
    "repeated_phrases",
    "repeated_lines",
)

TRAINING_ROWS = 50_000


def extract_text_features(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and `FEATURES` for every row, computed solely from its full text."""

    def extract_batch_features(batch: pa.RecordBatch) -> Columns:
        return {"doc_id": batch["doc_id"], **_compute_features(batch["text"])}

    schema = ", ".join(["doc_id bigint", *(f"{name} float" for name in FEATURES)])
    return map_texts(select_texts(docs), extract_batch_features, schema)


def fit_quality_model(
    features: DataFrame, labels: DataFrame, max_training_rows: int = TRAINING_ROWS
) -> AdditiveModel:
    """Fit `labels.quality` on at most `max_training_rows` labelled rows of `extract_text_features`.

    Labels with a null id or a value other than 0 or 1 are ignored. Duplicate labels count once,
    and conflicting labels are both used.
    """
    valid_labels = (
        labels.filter("quality IN (0, 1)").select("doc_id", "quality").distinct()
    )
    sample = bounded_sample(
        stage(features.join(valid_labels, "doc_id")), max_training_rows
    ).toArrow()
    return fit_additive_model(
        _as_matrix(sample.select(FEATURES)), sample["quality"].to_numpy()
    )


def apply_quality_model(features: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return `doc_id` and `score` (probability of good quality) per `extract_text_features` row."""
    ship_library(features.sparkSession)

    @F.arrow_udf("double")
    def predict_quality(*columns: pa.Array) -> pa.Array:
        return pa.array(model.predict(_as_matrix(columns)))

    return features.select("doc_id", predict_quality(*FEATURES).alias("score"))


def score_quality(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = TRAINING_ROWS
) -> DataFrame:
    """Fit a model on at most `max_training_rows` labelled rows and return every row's `score`.

    Texts are read once and not shuffled. Null text is scored as empty text, and rows with null or
    duplicate ids are scored normally. Without labels, every score is 0.5. Empty input returns no
    rows, and extra columns are ignored.
    """
    features = stage(extract_text_features(docs))
    return apply_quality_model(
        features, fit_quality_model(features, labels, max_training_rows)
    )


def _as_matrix(columns) -> np.ndarray:
    return np.column_stack([np.asarray(column, dtype=float) for column in columns])


def _compute_features(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words(texts)
    lines = Lines(texts, words)
    word_lengths = words.ends - words.starts
    n_words = np.maximum(words.counts, 1)
    n_lines = np.diff(lines.offsets)
    n_characters = np.maximum(words.count_characters(), 1)
    features = {
        "words": words.counts,
        "word_length": n_characters / n_words,
        "words_per_line": words.counts / n_lines,
        "short_words": segment_sums(word_lengths <= 3, words.offsets) / n_words,
        "long_words": segment_sums(word_lengths >= 20, words.offsets) / n_words,
        "symbols": words.count_bytes(SYMBOLS) / n_words,
        "exclamations": words.count_bytes(b"!?") / n_words,
        "full_stops": words.count_bytes(b".") / n_words,
        "commas": words.count_bytes(b",;:") / n_words,
        "capitals": words.count_bytes(CAPITALS) / n_characters,
        "digits": words.count_bytes(DIGITS) / n_characters,
        "echoed_words": words.count_echoes() / n_words,
        "repeated_words": words.count_repeated(1) / n_words,
        "repeated_phrases": words.count_repeated(5) / n_words,
        "repeated_lines": segment_sums(lines.repeated, lines.offsets) / n_lines,
    }
    return {name: values.astype(np.float32) for name, values in features.items()}

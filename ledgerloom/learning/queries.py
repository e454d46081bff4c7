"""End-to-end model pipelines that each run on a directory of input tables.

Models are saved to the `model` path, which defaults to a location in the shared scratch directory.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.sql import literal
from ledgerloom.learning import anomalies, categories, forecast, peers
from ledgerloom.sources.tables import read_entries
from ledgerloom.storage import files
from ledgerloom.storage.scratch import new_scratch_path, stage

log = logging.getLogger(__name__)


def entry_anomaly_scores(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Fit an anomaly model, score the entries and flag the top 1% for review."""
    model = model or new_scratch_path(spark, "anomaly_model")
    model_input = anomalies.prepare_model_input(read_entries(spark, data_dir))
    anomalies.fit(model_input, model)
    return anomalies.flag_top_scores(anomalies.score(model_input, model))


def suggest_category(
    spark: SparkSession,
    data_dir: str,
    model: str | None = None,
    train_before: date = date(2026, 7, 1),
) -> DataFrame:
    """Train on categorised entries before `train_before` and predict a category for the rest.

    Accuracy is evaluated on the held-out entries that have a category and saved with the model.
    """
    model = model or new_scratch_path(spark, "category_model")
    is_training = f"(booked_category IS NOT NULL AND entry_date < {literal(train_before)}) IS TRUE"
    entries = stage(
        categories.add_category_features(read_entries(spark, data_dir)).selectExpr(
            "row_no", "booked_category", "clues", f"{is_training} AS is_training"
        )
    )
    categories.fit(entries.filter("is_training"), model)
    predictions = categories.predict_categories(
        entries.filter("NOT is_training"), model
    )
    suggestions = stage(predictions.drop("clues", "is_training"))
    holdout_accuracy = categories.accuracy(suggestions)
    log.info("Accuracy of the category model on held-out entries: %s", holdout_accuracy)
    files.write_json(spark, f"{model}/accuracy.json", holdout_accuracy)
    return suggestions


def cash_forecast(
    spark: SparkSession,
    data_dir: str,
    history_start: date = date(2025, 1, 1),
    start: date = date(2026, 10, 1),
    months: int = 3,
) -> DataFrame:
    """Return forecast and actual monthly inflow and outflow for each institution."""
    return forecast.forecast_cash(
        read_entries(spark, data_dir), history_start, start, months
    )


def institution_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster institutions into five peer groups by spending mix for benchmarking."""
    return peers.assign_peer_groups(read_entries(spark, data_dir))

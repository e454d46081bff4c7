"""Unsupervised anomaly detection on entry amounts.

Amounts are roughly log-normal. The expected log amount is an item baseline plus an institution
offset, since a large church pays more for the same item. Both are medians, so they are robust to
the outliers being detected. The model is stored as two tables, so it scales to any number of
items and institutions.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.sql import exprs, literal
from ledgerloom.operators.cleansing import fill_defaults
from ledgerloom.operators.entries import get_cash_movements
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.ordering import number_rows
from ledgerloom.storage.layers import resolve_current_folder, replace_table
from ledgerloom.storage.scratch import estimate_memory_size, stage

# The entry count at which an institution's estimated offset is shrunk by half.
_SHRINKAGE_ENTRIES = 20

# Cap offsets at this factor so an institution that overstates every amount is still detected.
_MAX_INSTITUTION_FACTOR = 2

# Down-weight unusually small amounts, which are less costly than unusually large ones.
_SMALL_AMOUNT_WEIGHT = 0.5

_QUANTILE_ACCURACY = 1000

_MODEL_TABLE_SCHEMAS = {
    "items": "codigo_item string, typical double, item_entries bigint",
    "institutions": "instituicao string, offset double, institution_entries bigint",
}


def prepare_model_input(entries: DataFrame) -> DataFrame:
    """Build the model input from receipts and payments, and stage it for reuse across passes."""
    return stage(
        get_cash_movements(fill_defaults(entries)).selectExpr(
            "row_no",
            "instituicao",
            "codigo_item",
            "size AS amount",
            "ln(size) AS log_size",
        )
    )


def _join_model_table(rows: DataFrame, model_path: str, table_name: str) -> DataFrame:
    spark = rows.sparkSession
    path = resolve_current_folder(spark, f"{model_path}/{table_name}")
    table = spark.read.schema(_MODEL_TABLE_SCHEMAS[table_name]).parquet(path)
    join_key, _, weight_column = table.columns
    size = estimate_memory_size(spark, path)
    return lookup_join(
        rows, table, [join_key], spread_by="row_no", weight=weight_column, size=size
    )


def fit(model_input: DataFrame, model_path: str) -> None:
    """Fit the item baselines and institution offsets, and save them to `model_path`."""
    items = model_input.groupBy("codigo_item").agg(
        *exprs(
            f"percentile_approx(log_size, 0.5, {_QUANTILE_ACCURACY}) AS typical",
            "count(*) AS item_entries",
        )
    )
    replace_table(items, f"{model_path}/items")

    median_residual = (
        f"percentile_approx(log_size - typical, 0.5, {_QUANTILE_ACCURACY})"
    )
    shrunk_offset = f"{median_residual} * count(*) / (count(*) + {_SHRINKAGE_ENTRIES})"
    max_offset = f"ln({_MAX_INSTITUTION_FACTOR})"
    institutions = (
        _join_model_table(model_input, model_path, "items")
        .groupBy("instituicao")
        .agg(
            *exprs(
                f"least(greatest({shrunk_offset}, -{max_offset}), {max_offset}) AS offset",
                "count(*) AS institution_entries",
            )
        )
    )
    replace_table(institutions, f"{model_path}/institutions")


def score(model_input: DataFrame, model_path: str) -> DataFrame:
    """Score entries with a saved model, by the absolute log ratio of actual to expected amount.

    Amounts below the expected value are down-weighted. Unseen items have no baseline and score 0.
    """
    with_baselines = _join_model_table(
        _join_model_table(model_input, model_path, "items"), model_path, "institutions"
    )
    residual = "coalesce(log_size - typical - coalesce(offset, 0), 0)"
    return with_baselines.selectExpr(
        "row_no",
        "instituicao",
        "amount",
        f"greatest({residual}, -{_SMALL_AMOUNT_WEIGHT} * {residual}) AS score",
    )


def flag_top_scores(
    scored: DataFrame, top_fraction: Fraction = Fraction(1, 100)
) -> DataFrame:
    """Set `flagged` on exactly the `top_fraction` of rows by score, rounded up.

    Ties are broken by `row_no`. An approximate quantile with bounded error gives a lower bound on
    the threshold, so only rows at or above that bound are sorted to find the exact cutoff.
    """
    scored = stage(scored)
    lower_quantile = max(0.0, 1 - 2 * float(top_fraction) - 2 / _QUANTILE_ACCURACY)
    row_count, lower_bound = scored.selectExpr(
        "count(*)",
        f"percentile_approx(score, {literal(lower_quantile)}, {_QUANTILE_ACCURACY})",
    ).first()
    if not row_count:
        return scored.selectExpr("*", "false AS flagged")
    candidates = scored.filter(f"score >= {literal(lower_bound)}").select(
        "score", "row_no"
    )
    ranked = number_rows(candidates, [F.desc("score"), "row_no"], "place")
    cutoff_row = ranked.filter(f"place = {math.ceil(row_count * top_fraction)}").first()
    threshold = literal(cutoff_row.score)
    return scored.selectExpr(
        "*",
        f"score > {threshold} OR (score = {threshold} AND row_no <= {cutoff_row.row_no}) AS flagged",
    )

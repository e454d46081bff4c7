"""Amount outlier detection per institution and item, using the median absolute deviation (MAD).

Both the median and the MAD are exact. The median can fall on a half cent and the MAD on a quarter
cent, so the calculations use integer arithmetic in units of half and quarter cents.
"""

from pyspark.sql import DataFrame

from ledgerloom import settings
from ledgerloom.functions.sql import exprs
from ledgerloom.operators.cleansing import fill_defaults
from ledgerloom.operators.entries import get_cash_movements
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.medians import compute_median_bounds
from ledgerloom.storage.scratch import stage, stage_with_size

_GROUP_KEYS = ["instituicao", "codigo_item", "side"]


def find_amount_outliers(
    entries: DataFrame, limit: int = 10, min_entries: int = 8
) -> DataFrame:
    """Return entries more than `limit` median absolute deviations from their group's median."""
    amounts = get_cash_movements(fill_defaults(entries)).selectExpr(
        "row_no", *_GROUP_KEYS, "bigint(size * 100) AS cents"
    )
    deviation_expr = "(4 * cents - 2 * median_halves)"
    return (
        _add_median_stats(stage(amounts))
        .filter(f"group_entries >= {min_entries} AND deviation_quarters > 0")
        .filter(f"abs({deviation_expr}) > {limit}BD * deviation_quarters")
        .selectExpr(
            "row_no",
            *_GROUP_KEYS,
            "CAST(cents * 0.01 AS DECIMAL(18,2)) AS amount",
            "group_entries",
            "median_halves / 200 AS median_amount",
            "deviation_quarters / 400 AS median_deviation",
            f"{deviation_expr} / deviation_quarters AS score",
        )
    )


def _add_median_stats(amounts: DataFrame) -> DataFrame:
    """Add `group_entries`, `median_halves` and `deviation_quarters`.

    Groups that fit in one task use window functions; larger groups use histograms.
    """
    counts = amounts.groupBy(_GROUP_KEYS).agg(*exprs("count(*) AS group_entries"))
    large_groups, size = stage_with_size(
        counts.filter(
            f"group_entries > {settings.get_rows_per_task(amounts.sparkSession)}"
        )
    )
    if large_groups.isEmpty():
        return _add_medians_by_window(amounts)
    joined = lookup_join(
        amounts,
        large_groups,
        _GROUP_KEYS,
        spread_by="row_no",
        weight="group_entries",
        size=size,
    )
    small_group_stats = _add_medians_by_window(
        joined.filter("group_entries IS NULL").drop("group_entries")
    )
    return small_group_stats.unionByName(
        _add_medians_by_histogram(stage(joined.filter("group_entries IS NOT NULL")))
    )


def _add_medians_by_window(amounts: DataFrame) -> DataFrame:
    """Add the median and MAD using windows that share one shuffle. Each group must fit in a task."""
    partition_by = f"PARTITION BY {', '.join(_GROUP_KEYS)}"

    def add_doubled_median(
        df: DataFrame, value_expr: str, output_col: str
    ) -> DataFrame:
        row_number = f"row_number() OVER ({partition_by} ORDER BY {value_expr})"
        # For an odd count the middle value has weight 2; for an even count the middle two have 1 each.
        weight = f"greatest(2 - abs(2 * {row_number} - group_entries - 1), 0) AS weight"
        return df.selectExpr("*", weight).selectExpr(
            "* EXCEPT (weight)",
            f"sum(weight * {value_expr}) OVER ({partition_by}) AS {output_col}",
        )

    with_counts = amounts.selectExpr(
        "*", f"count(*) OVER ({partition_by}) AS group_entries"
    )
    with_median = add_doubled_median(with_counts, "cents", "median_halves")
    return add_doubled_median(
        with_median, "abs(2 * cents - median_halves)", "deviation_quarters"
    )


def _add_medians_by_histogram(amounts: DataFrame) -> DataFrame:
    """Add the median and MAD for large groups using histograms and a distributed sort."""

    def add_doubled_median(
        df: DataFrame, value_expr: str, output_col: str
    ) -> DataFrame:
        histogram = df.groupBy(*_GROUP_KEYS, *exprs(f"{value_expr} AS value")).count()
        medians = compute_median_bounds(
            histogram, _GROUP_KEYS, "value", "count"
        ).selectExpr(*_GROUP_KEYS, f"lower + upper AS {output_col}", "observations")
        joined = lookup_join(
            df, medians, _GROUP_KEYS, spread_by="row_no", weight="observations"
        )
        return joined.drop("observations")

    with_median = add_doubled_median(amounts, "cents", "median_halves")
    return add_doubled_median(
        with_median, "abs(2 * cents - median_halves)", "deviation_quarters"
    )

"""Exact medians of groups that are too large to fit in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerloom.functions.sql import exprs
from ledgerloom.operators.ordering import with_running_totals


def compute_median_bounds(
    histogram_df: DataFrame, group_cols: Sequence[str], value: str, weight: str
) -> DataFrame:
    """Return each group's two middle values, `lower` and `upper`, and its `observations` count.

    Each row of `histogram_df` represents `weight` observations of `value`. The median is the mean
    of the two bounds, which are equal for an odd count. Averaging is left to the caller, who can
    choose a data type that preserves precision. The order of tied rows does not matter.
    """
    cumulative_df = with_running_totals(
        histogram_df, group_cols, [value], weight, "_below", "_all"
    )
    spans_midpoint = f"2 * _below <= _all AND 2 * (_below + {weight}) >= _all"
    agg_exprs = (
        f"min({value}) AS lower",
        f"max({value}) AS upper",
        "max(_all) AS observations",
    )
    return (
        cumulative_df.filter(spans_midpoint)
        .groupBy(*group_cols)
        .agg(*exprs(*agg_exprs))
    )

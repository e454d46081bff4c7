"""Deterministic row selection: deduplication by key and global top-N."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.sql import exprs, identifier
from ledgerloom.operators.ordering import Order


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_exprs: Sequence[str] = (),
) -> DataFrame:
    """Return each key's first row by ascending SQL `order_by`, plus any aggregates in `agg_exprs`.

    Unlike `dropDuplicates`, this specifies which row is kept. Partial aggregation runs before the
    shuffle, so hot keys do not cause skew.
    """
    value_cols = ", ".join(identifier(name) for name in df.columns if name not in keys)
    first_row_expr = (
        f"min_by(struct({value_cols}), struct({', '.join(order_by)})) AS _first"
    )
    return (
        df.groupBy(*keys)
        .agg(*exprs(first_row_expr, *agg_exprs))
        .select("*", "_first.*")
        .drop("_first")
    )


def top_rows(df: DataFrame, order_by: Order, limit: int) -> DataFrame:
    """Return the first `limit` rows in a total order, with a leading 1-based `place` column."""
    row_number = F.row_number().over(Window.orderBy(*order_by)).alias("place")
    return df.orderBy(*order_by).limit(limit).select(row_number, "*")


def fingerprint(columns: Sequence[str]) -> str:
    """Return a SQL expression for a null-safe SHA-256 hash that matches when all `columns` do.

    Grouping by the hash avoids shuffling full rows, including their memos.
    """
    cast_exprs = ", ".join(f"CAST({identifier(name)} AS STRING)" for name in columns)
    return f"sha2(to_json(array({cast_exprs})), 256)"

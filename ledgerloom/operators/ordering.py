"""Row numbers, ranks, running totals and lag values for groups of any size.

A window function sends each group to one task. These operators instead range-partition and sort
by the group and order columns, so that a large group spans many contiguous partitions, and run the
window within each partition. Only groups that cross a partition boundary need a correction, and
there are at most two per partition. The sorted rows are staged first because range boundaries are
sampled, and every later pass or task retry must see the same ones.

The sort columns must define a total order within each group, or the result is nondeterministic.
"""

from collections.abc import Mapping, Sequence
from functools import cached_property
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.sql import exprs, literals, struct_of
from ledgerloom.storage.scratch import stage

Order = Sequence[str | Column]

# `monotonically_increasing_id` stores a row's index within its partition in the lower 33 bits.
_ROW_INDEX_IN_PARTITION = f"(_seq & {2**33 - 1})"

# `with_dense_index` numbers at most 2 ** _RANGE_BITS rows per window partition.
_RANGE_BITS = 14


class _SortedPartitions:
    """Sorted rows with their partition id, `_slice`, and an id, `_seq`, increasing in sort order."""

    def __init__(
        self, df: DataFrame, group_cols: Sequence[str], order_by: Order
    ) -> None:
        self.group = list(group_cols)
        sorted_df = df.repartitionByRange(*group_cols, *order_by).sortWithinPartitions(
            *group_cols, *order_by
        )
        self.rows = stage(
            sorted_df.selectExpr(
                "*",
                "spark_partition_id() AS _slice",
                "monotonically_increasing_id() AS _seq",
            )
        )
        self.is_split = len(self.rows.inputFiles()) > 1

    def earlier_slices(self, weight: str) -> str:
        """Return a SQL expression for the sum of `weight` over all preceding partitions."""
        if not self.is_split:
            return "0"
        sums = dict(self.rows.groupBy("_slice").agg(F.expr(f"sum({weight})")).collect())
        offsets = accumulate((sums.get(n, 0) for n in range(max(sums))), initial=0)
        return f"array({literals(offsets)})[_slice]"

    @cached_property
    def crossing(self) -> DataFrame | None:
        """The rows of groups that span a partition boundary, or None if no group does."""
        if not self.is_split:
            return None
        group_hash = f"xxhash64({', '.join(self.group)})"
        bounds_df = self.rows.groupBy("_slice").agg(
            *exprs(
                f"min_by({group_hash}, _seq) AS head",
                f"max_by({group_hash}, _seq) AS tail",
            )
        )
        shared_hashes = {
            a.tail for a, b in pairwise(sorted(bounds_df.collect())) if a.tail == b.head
        }
        return (
            self.rows.filter(f"{group_hash} IN ({literals(sorted(shared_hashes))})")
            if shared_hashes
            else None
        )

    def add_sums(
        self, df: DataFrame, keys: Sequence[str], weights: Mapping[str, str]
    ) -> DataFrame:
        """Add each weight's total per key, `<name>`, and exclusive running total, `<name>_before`.

        `keys` must start with the group columns. `_piece` identifies a key's rows within one
        partition by their first `_seq`.
        """
        key_sql = ", ".join(keys)
        window_prefix = f"PARTITION BY _slice, {key_sql} ORDER BY _seq ROWS BETWEEN UNBOUNDED PRECEDING AND"
        local_exprs, correction_exprs = {}, {}
        for name, weight in weights.items():
            before = f"{name}_before"
            local_exprs[before] = (
                f"sum({weight}) OVER ({window_prefix} CURRENT ROW) - {weight}"
            )
            local_exprs[name] = (
                f"sum({weight}) OVER ({window_prefix} UNBOUNDED FOLLOWING)"
            )
            correction_exprs[name] = (
                f"sum({name}) OVER (PARTITION BY {key_sql}) - {name}"
            )
            correction_exprs[before] = (
                f"sum({name}) OVER (PARTITION BY {key_sql} ORDER BY _slice) - {name}"
            )
        sum_exprs = [f"{sql} AS {name}" for name, sql in local_exprs.items()]
        if self.crossing is None:
            return df.selectExpr("*", *sum_exprs)

        subtotal_exprs = (
            f"sum({weight}) AS {name}" for name, weight in weights.items()
        )
        corrections_df = (
            self.crossing.groupBy("_slice", *keys)
            .agg(*exprs("min(_seq) AS _piece", *subtotal_exprs))
            .selectExpr(
                "_piece",
                f"{struct_of(correction_exprs)} AS _rest",
                f"count(*) OVER (PARTITION BY {key_sql}) AS _pieces",
            )
            .filter("_pieces > 1")
        )
        return (
            df.selectExpr(
                "*",
                *sum_exprs,
                f"first(_seq) OVER ({window_prefix} CURRENT ROW) AS _piece",
            )
            .join(F.broadcast(corrections_df), "_piece", "left")
            .withColumns(
                {
                    name: F.expr(f"{name} + coalesce(_rest.{name}, 0)")
                    for name in local_exprs
                }
            )
            .drop("_piece", "_rest", "_pieces")
        )


def number_rows(df: DataFrame, order_by: Order, name: str, after: int = 0) -> DataFrame:
    """Add consecutive row numbers in the given order, starting at `after` + 1."""
    partitions = _SortedPartitions(df, [], order_by)
    row_number = (
        f"{partitions.earlier_slices('1')} + {_ROW_INDEX_IN_PARTITION} + {after + 1}"
    )
    return partitions.rows.selectExpr(
        "* EXCEPT (_slice, _seq)", f"{row_number} AS {name}"
    )


def with_running_offsets(
    df: DataFrame, order_by: Order, weight: str, name: str
) -> DataFrame:
    """Add the sum of `weight`, which must not be null, over all preceding rows."""
    partitions = _SortedPartitions(df, [], order_by)
    local_sum = f"sum({weight}) OVER (PARTITION BY _slice ORDER BY _seq ROWS UNBOUNDED PRECEDING)"
    offset = f"{partitions.earlier_slices(weight)} + {local_sum} - {weight}"
    return partitions.rows.selectExpr("* EXCEPT (_slice, _seq)", f"{offset} AS {name}")


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    weight: str,
    before: str,
    total: str,
) -> DataFrame:
    """Add each group's exclusive running total and overall total of the non-null `weight`."""
    partitions = _SortedPartitions(df, group_cols, order_by)
    totals_df = partitions.add_sums(partitions.rows, group_cols, {total: weight})
    return totals_df.withColumnRenamed(f"{total}_before", before).drop("_slice", "_seq")


def with_group_row_number(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, name: str, size: str
) -> DataFrame:
    """Number each group's rows from 1 in the given order, and add the group's size."""
    counts_df = with_running_totals(
        df, group_cols, order_by, "1", before=name, total=size
    )
    return counts_df.withColumn(name, F.expr(f"{name} + 1"))


def with_group_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    measure: str,
    unique: str,
    name: str,
    totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Rank each group's rows by descending `measure`, with gaps after ties as in SQL `RANK`.

    `unique` is a tiebreaker that lets a very large tie be spread across partitions. `totals` maps
    additional output column names to non-null columns to sum per group.
    """
    partitions = _SortedPartitions(df, group_cols, [F.desc(measure), unique])
    totals = dict(totals or {})
    sums_df = partitions.add_sums(
        partitions.rows, group_cols, {"_rivals": "1", **totals}
    )
    sums_df = partitions.add_sums(sums_df, [*group_cols, measure], {"_tied": "1"})
    ranked_df = sums_df.withColumn(name, F.expr("_rivals_before - _tied_before + 1"))
    return ranked_df.select(*df.columns, name, *totals)


def with_previous_row(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, columns: Sequence[str]
) -> DataFrame:
    """Add a `previous` struct with `columns` from the group's preceding row, null for the first."""
    partitions = _SortedPartitions(df, group_cols, order_by)
    group_sql = ", ".join(group_cols)
    struct_expr = f"struct({', '.join(columns)})"
    lagged_df = partitions.rows.selectExpr(
        "*",
        f"lag({struct_expr}) OVER (PARTITION BY _slice, {group_sql} ORDER BY _seq) AS previous",
    )
    if partitions.crossing is not None:
        boundary_lags_df = (
            partitions.crossing.groupBy("_slice", *group_cols)
            .agg(*exprs("min(_seq) AS _first", f"max_by({struct_expr}, _seq) AS _last"))
            .selectExpr(
                "_first AS _seq",
                f"lag(_last) OVER (PARTITION BY {group_sql} ORDER BY _slice) AS _handed",
            )
        )
        lagged_df = lagged_df.join(F.broadcast(boundary_lags_df), "_seq", "left")
        lagged_df = lagged_df.withColumn(
            "previous", F.expr("coalesce(previous, _handed)")
        )
    return lagged_df.select(*df.columns, "previous")


def with_dense_index(df: DataFrame, ordinal_col: str, name: str) -> DataFrame:
    """Number rows 1..n in the order of a unique integer column that has gaps.

    Designed for large fact tables. A range of unique integers can't hold more rows than its width,
    so only the counts per range are sorted and staged, and the wide rows are shuffled once.
    """
    bucketed_df = df.selectExpr(
        "*", f"shiftright({ordinal_col}, {_RANGE_BITS}) AS _range"
    )
    counts_df = bucketed_df.groupBy("_range").agg(F.expr("count(*) AS _rows"))
    offsets_df = with_running_offsets(counts_df, ["_range"], "_rows", "_offset")
    return bucketed_df.join(offsets_df, "_range", "left").selectExpr(
        "* EXCEPT (_range, _rows, _offset)",
        f"_offset + row_number() OVER (PARTITION BY _range ORDER BY {ordinal_col}) AS {name}",
    )

"""Many-to-one joins that handle skewed join keys."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom import settings
from ledgerloom.functions.sql import literals
from ledgerloom.storage.scratch import stage_with_size

# Any key outside the 1,000 most frequent holds under 0.1% of the rows and is not salted.
MAX_HOT_KEYS = 1000
MAX_SALTS = 4096

# Maximum number of 64-bit rows in the `prefiltered_join` bitmap, regardless of key count.
_BITMAP_ROWS = 2**20


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: str,
    weight: str | None = None,
    counted_in: DataFrame | None = None,
    size: int | None = None,
    tasks: int | None = None,
    how: str = "left",
) -> DataFrame:
    """Join `df` to `lookup_df`, which must have one row per join key.

    If the lookup table's measured size is within the broadcast limit, it is broadcast to avoid
    shuffling `df`. Otherwise both sides are shuffled and hot keys are salted, with their lookup
    rows replicated once per salt.

    Args:
        spread_by: SQL expression over `df` that varies within a key, such as a row id. The salt
            is derived from its hash, so partitioning is deterministic across task retries.
        weight: Column of `lookup_df` holding each key's row count in `df`. If omitted, detecting
            hot keys requires a scan of the key columns of `df`.
        counted_in: DataFrame with the same keys that is cheaper to scan for hot keys than `df`.
        size: Size in bytes of an already materialized lookup table. If omitted, the table is
            staged and measured here.
        tasks: Number of partitions to repartition `df` into first, even for a broadcast join.
            Spark sizes tasks by input, which is misleading if the join makes rows much wider.
        how: 'left' or 'inner'.
    """
    spark, keys = df.sparkSession, list(keys)
    if size is None:
        lookup_df, size = stage_with_size(lookup_df)
    if size <= settings.get_broadcast_limit_bytes(spark):
        if tasks:
            df = df.repartition(tasks, F.expr(spread_by))
        return df.join(F.broadcast(lookup_df), keys, how)

    if weight is None:
        count_source_df = df if counted_in is None else counted_in
        key_counts_df = count_source_df.groupBy(keys).agg(F.expr("count(*) AS _weight"))
    else:
        key_counts_df = lookup_df.selectExpr(*keys, f"{weight} AS _weight")
    salt_count = _salt_count_expr(key_counts_df, keys)
    # Null keys never match, but would all land in one partition if they shared a salt.
    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
    salt_expr = (
        f"pmod(hash({spread_by}), IF({has_null_key}, {MAX_SALTS}, {salt_count}))"
    )
    salted_df = df.selectExpr("*", f"{salt_expr} AS _salt")
    if tasks:
        salted_df = salted_df.repartition(tasks, *keys, "_salt")
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0, {salt_count} - 1)) AS _salt"
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def _salt_count_expr(key_counts_df: DataFrame, keys: list[str]) -> str:
    """Return a SQL expression for the number of salt buckets for a row's key."""
    rows_per_task = settings.get_rows_per_task(key_counts_df.sparkSession)
    key_hash = f"xxhash64({', '.join(keys)})"
    hot_keys = (
        key_counts_df.filter(f"_weight > {rows_per_task}")
        .selectExpr(f"{key_hash} AS mark", "_weight AS weight")
        .orderBy(F.desc("weight"))
        .take(MAX_HOT_KEYS)
    )
    if not hot_keys:
        return "1"
    salt_count = min(math.ceil(hot_keys[0].weight / rows_per_task), MAX_SALTS)
    return (
        f"IF({key_hash} IN ({literals(key.mark for key in hot_keys)}), {salt_count}, 1)"
    )


def prefiltered_join(
    df: DataFrame, selection_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Inner-join wide, uniquely keyed rows to the small subset of their keys in `selection_df`.

    Broadcasting `selection_df` avoids shuffling unmatched rows. If it is too large, a bitmap of
    its keys is broadcast as a Bloom filter, which drops nearly all of them before the shuffle.
    """
    selection_df, size = stage_with_size(selection_df)
    if size <= settings.get_broadcast_limit_bytes(df.sparkSession):
        return df.join(F.broadcast(selection_df), keys)
    key_sql = ", ".join(keys)
    bucket = f"pmod(xxhash64({key_sql}), {_BITMAP_ROWS})"
    mask = f"shiftleft(1L, hash({key_sql}) & 63)"
    bitmap_df = selection_df.groupBy(F.expr(f"{bucket} AS _place")).agg(
        F.expr(f"bit_or({mask}) AS _bits")
    )
    is_bit_set = F.expr(f"_place = {bucket} AND _bits & {mask} <> 0")
    candidates_df = df.join(F.broadcast(bitmap_df), is_bit_set, "left_semi")
    return candidates_df.join(selection_df.hint("shuffle_hash"), keys)


def with_group_totals(
    df: DataFrame, keys: Sequence[str], agg_exprs: Sequence[str], *, spread_by: str
) -> DataFrame:
    """Add group aggregates to each row, like a window but without forcing a group into one task.

    The keys must not be null.
    """
    df, size = stage_with_size(df)
    totals_df = df.groupBy(*keys).agg(
        *map(F.expr, agg_exprs), F.expr("count(*) AS _members")
    )
    # The totals are no larger than the input, so measure them only if it is too large to broadcast.
    known_size = (
        size if size <= settings.get_broadcast_limit_bytes(df.sparkSession) else None
    )
    joined_df = lookup_join(
        df, totals_df, keys, spread_by=spread_by, weight="_members", size=known_size
    )
    return joined_df.drop("_members")

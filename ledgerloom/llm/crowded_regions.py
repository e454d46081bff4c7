"""Finds near-duplicate pairs that splitting a crowded LSH forest region into leaves may miss.

Comparisons within leaves cluster most near-duplicates into groups (connected components), and only
edges between groups can change the result. Two exact similarity bounds prune most of those, in time
linear in the shingle count. The remaining candidates are compared in leaf-sized block pairs.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.sql import exprs
from ledgerloom.llm.corpus import Columns, map_texts
from ledgerloom.llm.lsh_forest import LshForestConfig
from ledgerloom.llm.shingles import compute_shingle_sets
from ledgerloom.operators.joins import lookup_join
from ledgerloom.storage.scratch import stage

# With at most this many blocks outside the largest group, comparing block pairs is cheaper than a
# pass over the shingles.
_SMALL_REGION_BLOCKS = 2

# A group is split off if it has at least 1 / _LARGE_GROUP_DIVISOR of its region's weight, so the
# remainder shrinks geometrically with each pass.
_LARGE_GROUP_DIVISOR = 8


def filter_linkable_nodes(
    nodes: DataFrame, texts: DataFrame, config: LshForestConfig
) -> DataFrame:
    """Drop nodes with too many shingles unique within `texts` to reach the similarity threshold."""
    unique_shingle_counts = (
        _explode_shingles(texts, ["node"], config)
        .groupBy("shingle")
        .agg(*exprs("min(node) AS node", "count(*) AS holders"))
        .filter("holders = 1")
        .groupBy("node")
        .agg(F.expr("count(*) AS own"))
    )
    can_reach_threshold = (
        f"100 * (n_shingles - coalesce(own, 0)) >= {config.percent} * n_shingles"
    )
    return (
        nodes.join(unique_shingle_counts, "node", "left")
        .filter(can_reach_threshold)
        .drop("own")
    )


def build_remaining_leaves(
    crowded_members: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    config: LshForestConfig,
) -> DataFrame:
    """Return `leaf` and `node` rows so any pair in a region that could merge groups shares a leaf.

    Args:
        crowded_members: The `region`, `node` and `weight` of each member of a crowded region.
        components: The `component` of each `node` linked so far.
        texts: Each `node` with its `text` and `n_shingles`.
    """
    members = crowded_members.join(components, "node", "left").selectExpr(
        "region", "node", "weight", "coalesce(component, node) AS component"
    )
    return _build_block_pairs(
        _split_off_large_groups(stage(members), texts, config), config
    )


def _explode_shingles(
    texts: DataFrame, passthrough_columns: list[str], config: LshForestConfig
) -> DataFrame:
    """Return one row per text and distinct `shingle`, with the bigint `passthrough_columns`."""

    def explode_batch(batch: pa.RecordBatch) -> Columns:
        shingle_sets = compute_shingle_sets(batch["text"], config.shingle_words)
        sizes = list(map(len, shingle_sets))
        repeated_columns = {
            name: np.repeat(batch[name].to_numpy(), sizes)
            for name in passthrough_columns
        }
        return {
            **repeated_columns,
            "shingle": np.concatenate(shingle_sets).view(np.int64),
        }

    schema = ", ".join(f"{name} bigint" for name in [*passthrough_columns, "shingle"])
    return map_texts(texts.select(*passthrough_columns, "text"), explode_batch, schema)


def _find_multi_group_regions(members: DataFrame, config: LshForestConfig) -> DataFrame:
    """Return the regions that have multiple groups, with their `largest` group and block counts.

    `n_columns` is the block count for all members, and `n_rows` for those outside `largest`.
    """
    return (
        members.groupBy("region", "component")
        .agg(*exprs("sum(weight) AS weight", "count(*) AS size"))
        .groupBy("region")
        .agg(
            *exprs(
                "max(struct(weight, component)).component AS largest",
                f"{_LARGE_GROUP_DIVISOR} * max(weight) >= sum(weight) AS dominated",
                "sum(size) AS size",
                f"ceil(sum(weight) / {config.block_weight}) AS n_columns",
                f"ceil((sum(weight) - max(weight)) / {config.block_weight}) AS n_rows",
            )
        )
        .filter("n_rows > 0")
    )


def _split_off_large_groups(
    members: DataFrame, texts: DataFrame, config: LshForestConfig
) -> DataFrame:
    """Repeatedly split expensive regions that are dominated by a large group.

    One part has that group and its candidate matches. The other has every node outside the group.
    """
    finalized_parts = []
    while True:
        regions_to_split = _find_multi_group_regions(members, config).filter(
            f"dominated AND n_rows > {_SMALL_REGION_BLOCKS}"
        )
        if regions_to_split.isEmpty():
            return reduce(DataFrame.union, finalized_parts, members)
        annotated = stage(
            lookup_join(
                members, regions_to_split, ["region"], spread_by="node", weight="size"
            )
        )
        group_members = annotated.filter("component = largest")
        outsiders = annotated.filter("component <> largest")
        candidates = _filter_candidate_outsiders(
            outsiders, group_members, texts, config
        )
        parts = (annotated.filter("largest IS NULL"), group_members, candidates)
        finalized_parts += [part.select(members.columns) for part in parts]
        members = outsiders.withColumn("region", F.xxhash64("region")).select(
            members.columns
        )


def _filter_candidate_outsiders(
    outsiders: DataFrame,
    group_members: DataFrame,
    texts: DataFrame,
    config: LshForestConfig,
) -> DataFrame:
    """Return the nodes outside their region's `largest` group that may match one of its members.

    This uses an upper bound on Jaccard similarity: a node's overlap with any member is at most its
    overlap with the whole group, and every member has at least as many shingles as the smallest.
    """
    key_columns = ["node", "largest"]
    group_texts, outsider_texts = (
        side.select(key_columns).distinct().hint("shuffle_hash").join(texts, "node")
        for side in (group_members, outsiders)
    )
    group_shingles = _explode_shingles(group_texts, ["largest"], config).distinct()
    outsider_shingles = _explode_shingles(
        outsider_texts, [*key_columns, "n_shingles"], config
    )
    overlaps = (
        lookup_join(
            outsider_shingles,
            group_shingles,
            ["largest", "shingle"],
            spread_by="node",
            how="inner",
        )
        .groupBy(*key_columns, "n_shingles")
        .agg(F.expr("count(*) AS shared"))
    )
    min_sizes = group_texts.groupBy("largest").agg(
        F.expr("min(n_shingles) AS smallest")
    )
    overlap_stats = lookup_join(
        stage(overlaps), min_sizes, ["largest"], spread_by="node", how="inner"
    )
    min_union_size = "n_shingles + greatest(smallest - shared, 0)"
    candidates = overlap_stats.filter(
        f"100 * shared >= {config.percent} * ({min_union_size})"
    )
    return stage(outsiders.join(candidates, key_columns, "left_semi"))


def _build_block_pairs(members: DataFrame, config: LshForestConfig) -> DataFrame:
    """Build leaves pairing each block outside the largest group with every block of its region."""
    regions = _find_multi_group_regions(members, config)
    row_block = "pmod(xxhash64(node), n_rows)"
    column_block = "pmod(xxhash64(node), n_columns)"
    column_leaves = (
        f"transform(sequence(0L, n_rows - 1), n -> xxhash64(region, n, {column_block}))"
    )
    row_leaves = (
        f"transform(sequence(0L, n_columns - 1), n -> xxhash64(region, {row_block}, n))"
    )
    leaf_expr = f"explode(concat({column_leaves}, IF(component = largest, array(), {row_leaves}))) AS leaf"
    annotated = lookup_join(
        members, regions, ["region"], spread_by="node", weight="size", how="inner"
    )
    return annotated.selectExpr(leaf_expr, "node")

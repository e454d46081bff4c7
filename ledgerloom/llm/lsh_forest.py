"""Finds near-duplicate candidates with a MinHash LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree sorts the documents by a different rotation of their signature, so adjacent documents
share the longest prefix. A region is the subtree under a prefix of `min_depth` hashes. Depth adapts
to region size: a sparse region is a single leaf, while a crowded one (too large for a leaf) is
sorted by its deeper hashes and split into overlapping leaves.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgerloom.functions.sql import exprs
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.ordering import with_running_totals
from ledgerloom.storage.scratch import stage

_HASH_BYTES = 4
_MAX_DEPTH = 32


@dataclass(frozen=True)
class LshForestConfig:
    """The similarity threshold and LSH forest parameters for near-duplicate detection.

    A pair with similarity s shares no region with probability (1 - s ** min_depth) ** trees. With
    the defaults, that is 5 in a million at the threshold and under 1 in 10 ** 10 at 0.85.

    Attributes:
        shingle_words: The number of words per shingle.
        percent: The minimum Jaccard similarity of a near-duplicate pair, as a percentage.
        leaf_documents, leaf_shingles: Limits on how much one task compares at a time. A leaf fits
            at least eight documents, however long they are.
    """

    shingle_words: int = 5
    percent: int = 75
    trees: int = 32
    min_depth: int = 4
    leaf_documents: int = 512
    leaf_shingles: int = 2**21

    @property
    def weight(self) -> str:
        """The SQL expression for how much of a leaf's `leaf_shingles` capacity a document uses."""
        min_weight = self.leaf_shingles // self.leaf_documents
        max_weight = self.leaf_shingles // 8
        return f"greatest(least(n_shingles, {max_weight}), {min_weight})"

    @property
    def block_weight(self) -> int:
        """The capacity of one block. Each leaf of a crowded region consists of two blocks."""
        return self.leaf_shingles // 2


def find_shared_regions(nodes: DataFrame, config: LshForestConfig) -> DataFrame:
    """Return the `node`, `tree` and `weight` of each member of every multi-member `region`."""
    prefix_bytes = config.min_depth * _HASH_BYTES
    tree_nodes = nodes.selectExpr(
        "*", f"explode(sequence(0, {config.trees - 1})) AS tree"
    )
    members = tree_nodes.selectExpr(
        f"xxhash64(tree, substring(signature, tree * {prefix_bytes} + 1, {prefix_bytes})) AS region",
        f"{config.weight} AS weight",
        "tree",
        "node",
    )
    regions = members.groupBy("region").agg(
        *exprs("count(*) AS size", f"sum(weight) > {config.leaf_shingles} AS crowded")
    )
    shared_regions = regions.filter("size > 1")
    return stage(
        lookup_join(
            members,
            shared_regions,
            ["region"],
            spread_by="node",
            weight="size",
            how="inner",
        )
    )


def split_regions_into_blocks(members: DataFrame, config: LshForestConfig) -> DataFrame:
    """Sort each region's members by their tree's signature rotation and split them into blocks."""
    rotation_start = f"tree * {config.min_depth * _HASH_BYTES} + 1"
    path_expr = f"substring(concat(signature, signature), {rotation_start}, {_MAX_DEPTH * _HASH_BYTES})"
    paths = members.selectExpr("region", "node", "weight", f"{path_expr} AS path")
    cumulative_weights = with_running_totals(
        paths, ["region"], ["path", "node"], "weight", "before", "total"
    )
    block_expr = f"before DIV {config.block_weight} AS block"
    return stage(cumulative_weights.selectExpr("region", "node", "weight", block_expr))

"""Groups near-duplicate documents by transitive Jaccard similarity of their word shingle sets.

An LSH forest (`lsh_forest`) assigns documents to leaves of bounded size. Each task verifies the
edges within a leaf against the full shingle sets and returns a spanning forest, so candidate pairs
are never materialized. When a region of the forest is split into several leaves, a second pass
(`crowded_regions`) finds the edges between those leaves.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.sql import exprs
from ledgerloom.llm.corpus import (
    ROW_KEY,
    Columns,
    join_results,
    fetch_texts,
    select_keyed_texts,
    map_partitions,
    map_texts,
    rebatch,
)
from ledgerloom.llm.crowded_regions import filter_linkable_nodes, build_remaining_leaves
from ledgerloom.llm.lsh_forest import (
    LshForestConfig,
    split_regions_into_blocks,
    find_shared_regions,
)
from ledgerloom.llm.shingles import (
    compute_minhash_signatures,
    compute_shingle_sets,
    cluster_by_jaccard,
)
from ledgerloom.operators.components import connected_components
from ledgerloom.operators.joins import lookup_join, with_group_totals
from ledgerloom.storage.scratch import stage

_LINKS_PER_BATCH = 2**16


def find_near_duplicate_groups(
    docs: DataFrame, config: LshForestConfig = LshForestConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `kept` and `group_size` for every row.

    `component_id` is the smallest id in a document's connected component, and the document with
    that id is marked `kept`. Null, empty or blank text has no shingles and matches nothing. Each
    row is treated as a document, so duplicate rows match each other and get the same result. A
    null id is never the `component_id` of a group with a non-null id. Empty input returns no rows,
    and extra columns are ignored.
    """
    return _group_rows(docs, config).selectExpr(
        "doc_id",
        "n_shingles",
        "component_id",
        "doc_id <=> component_id AS kept",
        "group_size",
    )


def drop_near_duplicates(
    docs: DataFrame, config: LshForestConfig = LshForestConfig()
) -> DataFrame:
    """Keep one row, with all its columns, per group from `find_near_duplicate_groups`.

    The row with the smallest id is kept. Exactly one remains even if rows are tied or duplicated.
    """
    representatives = stage(
        _group_rows(docs, config)
        .filter("doc_id <=> component_id")
        .groupBy("component")
        .agg(F.min(F.struct(*ROW_KEY)).alias("keeper"), F.count("*").alias("tied"))
        .select("keeper.*", "tied")
        .groupBy(ROW_KEY)
        .agg(F.sum("tied").alias("tied"))
    )
    retained_docs = join_results(docs, representatives.select(ROW_KEY), "inner")
    return (
        retained_docs
        if representatives.filter("tied > 1").isEmpty()
        else retained_docs.dropDuplicates(["doc_id", "text"])
    )


def _group_rows(docs: DataFrame, config: LshForestConfig) -> DataFrame:
    """Assign each row to a component, collapsing rows with identical shingle sets into one node."""
    row_signatures = stage(
        _compute_signatures(docs, config).withColumn(
            "node", F.monotonically_increasing_id()
        )
    )
    nodes = stage(
        row_signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min(F.struct("node", *ROW_KEY, "n_shingles", "signature")).alias("first"),
            *exprs("min(doc_id) AS first_id", "count(*) AS copies"),
        )
        .select("digest", "first_id", "copies", "first.*")
    )
    components = _find_connected_components(docs, nodes, config)
    labelled_nodes = nodes.join(components, "node", "left").selectExpr(
        "digest", "first_id", "copies", "coalesce(component, node) AS component"
    )
    agg_exprs = ["min(first_id) AS component_id", "sum(copies) AS group_size"]
    groups = with_group_totals(
        labelled_nodes, ["component"], agg_exprs, spread_by="digest"
    )
    return lookup_join(
        row_signatures, groups, ["digest"], spread_by="node", weight="copies"
    ).selectExpr(
        *ROW_KEY,
        "doc_id",
        "n_shingles",
        "coalesce(component, node) AS component",
        "coalesce(component_id, doc_id) AS component_id",
        "coalesce(group_size, 1) AS group_size",
    )


def _compute_signatures(docs: DataFrame, config: LshForestConfig) -> DataFrame:
    def compute_batch_signatures(batch: pa.RecordBatch) -> Columns:
        shingle_sets = compute_shingle_sets(batch["text"], config.shingle_words)
        return {
            **{name: batch[name] for name in ("doc_id", *ROW_KEY)},
            "n_shingles": list(map(len, shingle_sets)),
            "digest": [
                xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None
                for s in shingle_sets
            ],
            "signature": list(
                map(
                    bytes,
                    compute_minhash_signatures(
                        shingle_sets, config.trees * config.min_depth
                    ),
                )
            ),
        }

    schema = (
        "doc_id bigint, row_id bigint, row_variant int, n_shingles bigint, digest binary, "
        "signature binary"
    )
    return map_texts(select_keyed_texts(docs), compute_batch_signatures, schema)


def _find_connected_components(
    docs: DataFrame, nodes: DataFrame, config: LshForestConfig
) -> DataFrame:
    """Return each linked `node` and its `component`, fetching text only for candidate matches."""
    members = find_shared_regions(nodes, config)
    candidate_nodes = (
        members.groupBy("node")
        .agg(F.expr("any(crowded) AS crowded"))
        .join(nodes, "node")
    )
    text_requests = candidate_nodes.select(*ROW_KEY, "node", "n_shingles", "crowded")
    texts = stage(
        fetch_texts(docs, text_requests).select("node", "n_shingles", "crowded", "text")
    )
    leaves = members.filter("NOT crowded").selectExpr("region AS leaf", "node")
    if members.filter("crowded").isEmpty():
        return connected_components(_confirm(leaves, texts, config))

    signatures = filter_linkable_nodes(nodes, texts.filter("crowded"), config).select(
        "node", "signature"
    )
    block_members = split_regions_into_blocks(
        members.filter("crowded").join(signatures, "node"), config
    )
    block_leaves = block_members.selectExpr(
        "explode(array(xxhash64(region, block), xxhash64(region, block + 1))) AS leaf",
        "node",
    )
    edges = stage(_confirm(leaves.union(block_leaves), texts, config))
    initial_components = stage(connected_components(edges))
    remaining_edges = _confirm(
        build_remaining_leaves(block_members, initial_components, texts, config),
        texts,
        config,
    )
    return connected_components(remaining_edges.union(initial_components))


def _confirm(leaves: DataFrame, texts: DataFrame, config: LshForestConfig) -> DataFrame:
    """Return edges (`a`, `b`) spanning the clusters in each `leaf`, verified on full shingle sets.

    The same small set of nodes usually shares a leaf in many trees, and is compared only once.
    """

    def iter_leaf_members(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in rebatch(batches):
            shingle_sets = compute_shingle_sets(batch["text"], config.shingle_words)
            yield from zip(
                batch["leaf"].to_pylist(), batch["node"].to_pylist(), shingle_sets
            )

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        edges = {"a": [], "b": []}
        for _, members in groupby(iter_leaf_members(batches), itemgetter(0)):
            _, nodes, shingle_sets = zip(*members)
            edges["a"] += nodes
            edges["b"] += [
                nodes[root] for root in cluster_by_jaccard(shingle_sets, config.percent)
            ]
            if len(edges["a"]) >= _LINKS_PER_BATCH:
                yield edges
                edges = {"a": [], "b": []}
        yield edges

    texts_by_leaf = (
        leaves.groupBy("leaf")
        .agg(F.expr("sort_array(collect_set(node)) AS nodes"))
        .filter("size(nodes) > 1")
        .selectExpr("xxhash64(nodes) AS leaf", "nodes")
        .selectExpr("leaf", "explode(nodes) AS node")
        .groupBy("node")
        .agg(F.collect_set("leaf").alias("leaves"))
        .hint("shuffle_hash")
        .join(texts, "node")
        .selectExpr("explode(leaves) AS leaf", "node", "text")
        .repartition("leaf")
        .sortWithinPartitions("leaf", "node")
    )
    return map_partitions(texts_by_leaf, build_edges, "a bigint, b bigint").filter(
        "a <> b"
    )

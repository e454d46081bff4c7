"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerloom import settings
from ledgerloom.functions.sql import exprs
from ledgerloom.operators.joins import lookup_join
from ledgerloom.storage.scratch import stage, stage_with_size


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each connected `node` and its `component`, given edges between bigint ids `a` and `b`.

    A component is identified by one of its node ids. Each iteration merges every node into a
    neighbour, shrinking the graph by a constant factor regardless of its diameter. Once the
    remaining edges fit in a single task, that task labels them locally.
    """
    edges = _deduplicate_edges(edges)
    leader_mappings: list[DataFrame] = []
    while edges.count() > settings.get_rows_per_task(edges.sparkSession):
        leaders, size = stage_with_size(
            _choose_leaders(edges, seed=len(leader_mappings))
        )
        for endpoint, other in (("a", "b"), ("b", "a")):
            lookup = leaders.withColumnRenamed("node", endpoint)
            edges = lookup_join(
                edges, lookup, [endpoint], spread_by=other, weight="degree", size=size
            )
            edges = edges.selectExpr(f"leader AS {endpoint}", other)
        edges = _deduplicate_edges(edges)
        leader_mappings.append(leaders)

    labels = _label_components_locally(edges)
    for leaders in reversed(leader_mappings):
        joined = lookup_join(
            leaders, labels.toDF("leader", "component"), ["leader"], spread_by="node"
        )
        labels = joined.selectExpr("node", "coalesce(component, leader) AS component")
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return stage(canonical_edges.distinct())


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Choose each node's leader from itself and its neighbours by the lowest seeded hash."""
    candidates = edges.selectExpr(
        "stack(2, a, b, b, a) AS (node, neighbour)"
    ).selectExpr(
        "node",
        f"IF(xxhash64({seed}, node) < xxhash64({seed}, neighbour), node, neighbour) AS best",
    )
    return candidates.groupBy("node").agg(
        *exprs(f"min_by(best, xxhash64({seed}, best)) AS leader", "count(*) AS degree")
    )


def _label_components_locally(edges: DataFrame) -> DataFrame:
    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_arrays = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
        if not edge_arrays:
            return
        nodes, endpoints = np.unique(np.concatenate(edge_arrays), return_inverse=True)
        endpoints = endpoints.reshape(-1, 2)
        roots = np.arange(len(nodes))
        while len(endpoints):
            np.minimum.at(roots, endpoints.max(axis=1), endpoints.min(axis=1))
            while (roots != roots[roots]).any():
                roots = roots[roots]
            endpoints = roots[endpoints]
            endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})

    return edges.coalesce(1).mapInArrow(
        label_partition, "node bigint, component bigint"
    )

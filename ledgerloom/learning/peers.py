"""Grouping institutions by the mix of categories that their payments fall under."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.functions.sql import exprs
from ledgerloom.functions.text import is_present
from ledgerloom.operators.entries import payments
from ledgerloom.operators.joins import lookup_join, with_group_totals
from ledgerloom.operators.ordering import number_rows
from ledgerloom.storage.scratch import stage

_MAX_ITERATIONS = 100


def assign_peer_groups(
    entries: DataFrame, groups: int = 5, min_payments: int = 20
) -> DataFrame:
    """Per institution with enough payments: its `peer_group`, and the `distance` to its mean mix.

    A mix is the share of an institution's categorised payments, by count, under each code.
    """
    counts = (
        payments(entries)
        .filter(is_present("codigo_categoria"))
        .groupBy("instituicao", F.expr("codigo_categoria AS code"))
        .count()
    )
    shares = stage(
        with_group_totals(
            counts, ["instituicao"], ["sum(count) AS payments"], spread_by="code"
        )
        .filter(f"payments >= {min_payments}")
        .selectExpr("instituicao", "payments", "code", "count / payments AS share")
    )
    assigned = _fill_empty_clusters(stage(_cluster(shares, groups)), groups)
    return _compute_centroid_distances(
        lookup_join(shares, assigned, ["instituicao"], spread_by="code"), assigned
    )


def _cluster(shares: DataFrame, groups: int) -> DataFrame:
    """Each institution's `peer_group` by k-means, and a `mix` id that equal mixes share.

    Every code is an axis of its own, and the mixes are sparse vectors.
    """
    axes = number_rows(shares.groupBy("code").count(), ["code"], "axis", after=-1)
    n_axes = axes.count()
    if not n_axes:
        return shares.selectExpr("instituicao", "0L AS mix", "1 AS peer_group")
    mixes = (
        lookup_join(shares, axes, ["code"], spread_by="instituicao", weight="count")
        .groupBy("instituicao")
        .agg(
            *exprs(
                "sort_array(collect_list(struct(axis, share))) AS parts",
                "bit_xor(xxhash64(code, share)) AS mix",
            )
        )
    )
    # No SQL function builds a sparse vector, but one can be read from its JSON form.
    vector = f"struct(0 AS type, {n_axes} AS size, parts.axis AS indices, parts.share AS values)"
    schema = StructType().add("features", VectorUDT())
    parsed = F.from_json(F.expr(f"to_json(struct({vector} AS features))"), schema)
    points = stage(
        mixes.select("instituicao", "mix", parsed["features"].alias("features"))
    )
    model = KMeans(k=groups, seed=1, maxIter=_MAX_ITERATIONS, tol=1e-5).fit(points)
    return model.transform(points).selectExpr(
        "instituicao", "mix", "prediction + 1 AS peer_group"
    )


def _fill_empty_clusters(assigned: DataFrame, groups: int) -> DataFrame:
    """K-means can leave a group empty; give it a mix from a group that has several."""
    while True:
        used = assigned.groupBy("peer_group").agg(
            *exprs("min(mix) AS low", "max(mix) AS high")
        )
        used = used.collect()
        empty = set(range(1, groups + 1)) - {group.peer_group for group in used}
        spare = [group.high for group in used if group.low != group.high]
        if not empty or not spare:
            return assigned
        moved = F.expr(f"IF(mix = {min(spare)}, {min(empty)}, peer_group)")
        assigned = assigned.withColumn("peer_group", moved)


def _compute_centroid_distances(shares: DataFrame, assigned: DataFrame) -> DataFrame:
    """Distances on sparse mixes, by |x - m|² = |m|² + Σ x (x - 2m) over the codes that x has."""
    # The two broadcast tables have one row per peer group.
    sizes = F.broadcast(assigned.groupBy("peer_group").agg(F.expr("count(*) AS peers")))
    means = stage(
        shares.groupBy("peer_group", "code")
        .agg(*exprs("sum(share) AS summed", "count(*) AS users"))
        .join(sizes, "peer_group")
        .selectExpr("peer_group", "code", "summed / peers AS mean", "users")
    )
    norms = F.broadcast(
        means.groupBy("peer_group").agg(F.expr("sum(mean * mean) AS norm"))
    )
    return (
        lookup_join(
            shares,
            means,
            ["peer_group", "code"],
            spread_by="instituicao",
            weight="users",
        )
        .groupBy("instituicao", "payments", "peer_group")
        .agg(F.expr("sum(share * (share - 2 * mean)) AS own"))
        .join(norms, "peer_group")
        .selectExpr(
            "instituicao",
            "payments",
            "peer_group",
            "sqrt(greatest(norm + own, 0)) AS distance",
        )
    )

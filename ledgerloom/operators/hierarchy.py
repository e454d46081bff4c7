"""Operators for parent-child hierarchies of any depth that tolerate unknown parents and cycles.

Both operators use pointer jumping: every node keeps a pointer to an ancestor, and each iteration
replaces it with that ancestor's pointer. A chain of depth d takes about log2(d) iterations, there
is never more than one row per node, and finished nodes are not rewritten.

The input must have a unique `id` and a nullable `parent`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.sql import exprs, struct_of, with_sql_columns
from ledgerloom.operators.cleansing import union_by_name
from ledgerloom.operators.joins import lookup_join, with_group_totals
from ledgerloom.storage.scratch import stage, stage_with_size


def compute_node_levels(nodes: DataFrame) -> DataFrame:
    """Return each node's `id`, its `level` (1 for a root) and its root id as `top`.

    A node with a null or unknown parent is a root. Both values are null in or below a cycle.
    """
    # `top` is the highest ancestor found so far, `level` counts from it, and `jump` is its parent.
    state, size = stage_with_size(
        nodes.selectExpr("id", "parent AS jump", "id AS top", "1L AS level")
    )
    finished: list[DataFrame] = []
    prev_pending_count = None
    while True:
        pending = state.filter("jump IS NOT NULL")
        finished.append(state.filter("jump IS NULL"))
        # Every rooted chain resolves at least one node per iteration; only cycles make no progress.
        pending_count = pending.count()
        if pending_count in (0, prev_pending_count):
            break
        prev_pending_count = pending_count
        ancestors = union_by_name([*finished, pending]).selectExpr(
            "id AS jump", "struct(jump, top, level) AS above"
        )
        state = stage(
            lookup_join(
                pending, ancestors, ["jump"], spread_by="id", size=size
            ).selectExpr(
                "id",
                "above.jump",
                "coalesce(above.top, top) AS top",
                "level + coalesce(above.level, 0) AS level",
            )
        )
    return union_by_name([*finished, pending.select("id")]).select("id", "level", "top")


def with_subtree_sums(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add `subtree_<measure>`: the sum over each node and its descendants, each counted once.

    Nodes in a cycle are descendants of one another, so they share the same subtree.
    """
    sum_columns = [f"subtree_{name}" for name in measures]
    # After iteration k, a node's sums cover 2 ** k levels and `jump` points that many levels up.
    # `reached` means some node still pointed to it; `least_passed` is the minimum id on its path.
    state, size = stage_with_size(
        nodes.selectExpr(
            "*",
            *(f"{name} AS subtree_{name}" for name in measures),
            "parent AS jump",
            "id AS least_passed",
            "true AS reached",
        )
    )
    finished: list[DataFrame] = []
    prev_reached_count = None
    while True:
        state, size = stage_with_size(_pointer_jumping_step(state, sum_columns, size))
        reached_count, changed_count = state.selectExpr(
            "count_if(reached)", "count_if(reached AND lowered)"
        ).first()
        state = state.drop("lowered")
        # Once the reached count stops decreasing, the reached nodes are exactly the cycle members.
        # Once none of them finds a smaller id, `least_passed` labels each cycle by its minimum id.
        if reached_count in (0, prev_reached_count) and not changed_count:
            break
        prev_reached_count = reached_count
        finished.append(state.filter("NOT reached AND jump IS NULL"))
        state = state.filter("reached OR jump IS NOT NULL")

    with_sums = union_by_name([*finished, state])
    if reached_count:
        with_sums = _assign_cycle_totals(with_sums, state.filter("reached"), measures)
    return with_sums.select(*nodes.columns, *sum_columns)


def _pointer_jumping_step(
    state: DataFrame, sum_columns: list[str], size: int
) -> DataFrame:
    """Propagate each node's sums to the ancestor it points to, then double its jump distance."""
    sums_struct = F.expr(
        struct_of({name: f"sum({name})" for name in sum_columns})
    ).alias("pushed")
    propagated = (
        state.filter("jump IS NOT NULL").groupBy(F.expr("jump AS id")).agg(sums_struct)
    )
    ancestors = state.selectExpr("id AS jump", "struct(jump, least_passed) AS above")
    joined = lookup_join(state, ancestors, ["jump"], spread_by="id", size=size).join(
        propagated, "id", "left"
    )
    return with_sql_columns(
        joined,
        **{name: f"{name} + coalesce(pushed.{name}, 0)" for name in sum_columns},
        jump="above.jump",
        lowered="above.least_passed < least_passed",
        least_passed="least(least_passed, above.least_passed)",
        reached="pushed IS NOT NULL",
    ).drop("above", "pushed")


def _assign_cycle_totals(
    nodes: DataFrame, cycle_nodes: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Replace the overcounted sums of cycle members with the total for their cycle.

    The total is the members' own values plus the subtree sums of their children outside the cycle.
    """
    sum_columns = [f"subtree_{name}" for name in measures]
    child_totals = nodes.groupBy(F.expr("parent AS id")).agg(
        *exprs(
            *(
                f"sum(IF(reached, {name}, subtree_{name})) AS _{name}"
                for name in measures
            )
        )
    )
    cycle_totals = with_group_totals(
        cycle_nodes.drop(*sum_columns).join(child_totals, "id"),
        ["least_passed"],
        [f"sum(_{name}) AS subtree_{name}" for name in measures],
        spread_by="id",
    )
    return nodes.filter("NOT reached").unionByName(cycle_totals.select(nodes.columns))

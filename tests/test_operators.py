"""Tests comparing shared operators to brute-force results on small-data and distributed paths."""

import random
import statistics
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from ledgerloom import settings
from ledgerloom.operators import ordering, rules
from ledgerloom.operators.components import connected_components
from ledgerloom.operators.hierarchy import compute_node_levels, with_subtree_sums
from ledgerloom.operators.joins import lookup_join, with_group_totals
from ledgerloom.operators.medians import compute_median_bounds
from ledgerloom.operators.selection import fingerprint, first_per_key
from tests.support import create_df, get_query_plan, rows, session_settings

_rng = random.Random(1)
_TEAMS = ["hot"] * 6 + ["a", "z", None]

# (id, team, value) rows with a skewed team key, a null team, and many tied values.
RECORDS = [
    (id_, _rng.choice([*_TEAMS, f"t{id_ % 9}"]), _rng.choice([0, 0, 0, 1, 5, 9]))
    for id_ in sorted(_rng.sample(range(-90_000, 90_000), 300))
]


def team(name):
    return [record for record in RECORDS if record[1] == name]


@pytest.fixture
def records(spark):
    return create_df(spark, "id bigint, team string, value bigint", RECORDS[::-1])


def test_rows_are_numbered_without_gaps(records, any_size):
    numbered_df = ordering.number_rows(records, [F.desc("value"), "id"], "n", after=10)
    expected = sorted(RECORDS, key=lambda record: (-record[2], record[0]))
    assert rows(numbered_df, "n", "id") == [
        (n, r[0]) for n, r in enumerate(expected, 11)
    ]


def test_dense_index_is_consecutive_for_sparse_ids(records, any_size):
    numbered_df = ordering.with_dense_index(records, "id", "n")
    assert rows(numbered_df, "n", "id") == [(n, r[0]) for n, r in enumerate(RECORDS, 1)]


def test_running_totals_accumulate_across_partitions(records, any_size):
    totals_df = ordering.with_running_totals(
        records, ["team"], ["id"], "value", "before", "total"
    )
    expected = [
        (
            id_,
            sum(r[2] for r in team(name) if r[0] < id_),
            sum(r[2] for r in team(name)),
        )
        for id_, name, _ in RECORDS
    ]
    assert rows(totals_df, "id", "before", "total") == expected


def test_running_offsets_accumulate_globally(records, as_if_large):
    offsets_df = ordering.with_running_offsets(records, ["id"], "value", "before")
    expected = zip(
        (r[0] for r in RECORDS), accumulate((r[2] for r in RECORDS), initial=0)
    )
    assert rows(offsets_df, "id", "before") == list(expected)


def test_ties_get_same_rank_across_partitions(records, as_if_large):
    ranked_df = ordering.with_group_rank(
        records, ["team"], "value", unique="id", name="rank"
    )
    expected = [
        (id_, 1 + sum(r[2] > value for r in team(name))) for id_, name, value in RECORDS
    ]
    assert rows(ranked_df, "id", "rank") == expected


def test_previous_row_is_found_across_partitions(records, as_if_large):
    lagged_df = ordering.with_previous_row(records, ["team"], ["id"], ["id"])
    expected = [
        (id_, max((r[0] for r in team(name) if r[0] < id_), default=None))
        for id_, name, _ in RECORDS
    ]
    assert rows(lagged_df, "id", "previous.id") == expected


def test_row_numbering_handles_empty_input(records, as_if_large):
    empty_df = records.filter("false")
    assert rows(ordering.number_rows(empty_df, ["id"], "n")) == []
    assert (
        rows(ordering.with_group_row_number(empty_df, ["team"], ["id"], "n", "size"))
        == []
    )


def test_medians_are_exact(records, as_if_large):
    histogram_df = records.groupBy("team", F.expr("pmod(id, 40) AS size")).count()
    bounds_df = compute_median_bounds(histogram_df, ["team"], "size", "count")
    for name, lower, upper, num_observations in bounds_df.collect():
        sizes = [record[0] % 40 for record in team(name)]
        assert (lower, upper) == (
            statistics.median_low(sizes),
            statistics.median_high(sizes),
        )
        assert num_observations == len(sizes)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_matches_standard_join(spark, records, any_size, how):
    lookup_df = create_df(
        spark,
        "team string, label int",
        [("hot", 1), ("a", 2), ("unused", 3), (None, 4)],
    )
    joined_df = lookup_join(records, lookup_df, ["team"], spread_by="id", how=how)
    assert rows(joined_df) == rows(records.join(lookup_df, "team", how))


def test_large_lookup_join_distributes_skewed_key_without_broadcast(
    spark, records, as_if_large
):
    lookup_df = create_df(spark, "team string, label int", [("hot", 1)])
    joined_df = lookup_join(records, lookup_df, ["team"], spread_by="id")
    row_partitions = rows(joined_df, "team", "spark_partition_id()")
    assert (
        len(
            Counter(
                partition_id for name, partition_id in row_partitions if name == "hot"
            )
        )
        > 2
    )
    assert "Broadcast" not in get_query_plan(joined_df)


@pytest.mark.parametrize(
    ("threshold", "size"), [("-1", -1), ("7", 7), ("7b", 7), ("2MB", 2**21)]
)
def test_broadcast_limit_uses_session_config(spark, threshold, size):
    with session_settings(spark, {settings.BROADCAST_THRESHOLD: threshold}):
        assert (
            settings.get_broadcast_limit_bytes(spark)
            == size * settings.PARQUET_EXPANSION
        )


def test_group_totals_are_added_to_every_row(records, any_size):
    non_null_df = records.dropna()
    totals_df = with_group_totals(
        non_null_df, ["team"], ["sum(value) AS total"], spread_by="id"
    )
    expected = [
        (id_, sum(r[2] for r in team(name))) for id_, name, _ in RECORDS if name
    ]
    assert rows(totals_df, "id", "total") == expected


def test_first_per_key_preserves_entire_row_including_nulls(spark):
    df = create_df(
        spark, "key string, n int, note string", [("k", 2, "later"), ("k", 1, None)]
    )
    assert rows(first_per_key(df, ["key"], ["n"]), "key", "n", "note") == [
        ("k", 1, None)
    ]


def test_fingerprint_distinguishes_nulls_empty_strings_and_shifted_values(spark):
    values = [None, "", "a", "null", '","', "a,"]
    df = create_df(
        spark, "a string, b string", [(a, b) for a in values for b in values] * 2
    )
    assert len(set(rows(df, fingerprint(["a", "b"])))) == len(values) ** 2


@pytest.mark.parametrize("fillers", [0, 5001])
def test_classification_is_independent_of_rule_count(spark, any_size, fillers):
    rule_rows = [(n, "s", f"NEVER {n}", "filler", True, 0) for n in range(fillers)]
    rule_rows += [
        (6000, "s", "CARTAO", "card", None, 2),
        (6001, "s", "A", "letter", True, None),
    ]
    rule_rows += [
        (6002, "s", "CARTAO", "shadowed", True, 3),
        (-1, "other", "", "foreign", True, 4),
    ]
    labels_df = create_df(
        spark, "label string", zip(["um cartão", "a", "a", "pix", "", None])
    )
    rule_set = rules.RuleSet(create_df(spark, "classification_rules", rule_rows))
    assert rows(rule_set.classify(labels_df, "label", "s"), "label", "rule.*") == [
        ("", "Outros", False, None),
        *[("a", "letter", True, None)] * 2,
        ("pix", "Outros", False, None),
        ("um cartão", "card", None, 2),
        (None, "Outros", False, None),
    ]
    assert set(
        rows(rule_set.classify(labels_df, "label", "unused"), "rule.class_name")
    ) == {("Outros",)}


# A long chain with a missing parent, an 11-node cycle with descendants, a self-loop, and a wide tree.
PARENTS = (
    {node: node - 1 for node in range(1, 22)}
    | {node: 30 + (node * 4 + 1) % 11 for node in range(30, 41)}
    | {node: 60 + (node + 1) % 11 for node in range(60, 71)}
    | {71: 65, 72: 71, 73: 71, 80: 80, 81: 80, 100: None}
    | dict.fromkeys(range(101, 160), 100)
)


def get_ancestor_path(node):
    path = []
    while node in PARENTS and node not in path:
        path.append(node)
        node = PARENTS[node]
    return path, node in PARENTS


@pytest.fixture
def nodes(spark):
    node_rows = [(node, parent, node) for node, parent in PARENTS.items()]
    return create_df(spark, "id bigint, parent bigint, weight bigint", node_rows)


def test_node_levels_and_roots_are_computed_at_any_depth(nodes, as_if_large):
    expected = []
    for node in sorted(PARENTS):
        path, has_cycle = get_ancestor_path(node)
        expected.append(
            (node, None, None) if has_cycle else (node, len(path), path[-1])
        )
    assert rows(compute_node_levels(nodes)) == expected


def test_subtree_sums_count_each_node_once(nodes, as_if_large):
    expected = [
        (root, sum(n for n in PARENTS if root in get_ancestor_path(n)[0]))
        for root in sorted(PARENTS)
    ]
    assert (
        rows(with_subtree_sums(nodes, ["weight"]), "id", "subtree_weight") == expected
    )


def test_connected_components_handles_chain_and_star_graphs(spark, any_size):
    chain = random.Random(2).sample(range(100), 50)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(501, 560)),
        (-1, -2),
        (7, 7),
    ]
    components = {}
    for node, component in rows(
        connected_components(create_df(spark, "a bigint, b bigint", edges))
    ):
        components.setdefault(component, []).append(node)
    assert sorted(map(sorted, components.values())) == [
        [-2, -1],
        sorted(chain),
        list(range(500, 560)),
    ]

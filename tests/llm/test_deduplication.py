"""Tests for near-duplicate, line and passage deduplication on large-scale and incremental paths."""

import random

import numpy as np
import pytest

from ledgerloom.llm import cuckoo, near_duplicates, suffix_dedup
from ledgerloom.llm.crowded_regions import build_remaining_leaves
from ledgerloom.llm.cuckoo import CuckooFilter
from ledgerloom.llm.line_dedup import LineIndex
from ledgerloom.llm.lsh_forest import LshForestConfig
from ledgerloom.llm.near_duplicates import find_near_duplicate_groups
from ledgerloom.llm.shingles import (
    compute_intersection_sizes,
    compute_minhash_signatures,
)
from ledgerloom.llm.suffix_dedup import SuffixIndex
from tests.llm import brute_force
from tests.llm.corpora import (
    create_corpus_df,
    replace_random_words,
    generate_text,
    generate_sentence,
    words,
)
from tests.support import create_df, sort_records, get_query_plan, rows


def test_minhash_match_rate_approximates_jaccard_similarity():
    shingles = np.random.default_rng(0).integers(2**64, size=(400, 80), dtype=np.uint64)
    matches = compute_minhash_signatures(
        list(shingles[:, :70]), 128
    ) == compute_minhash_signatures(list(shingles[:, 10:]), 128)
    assert matches.mean() == pytest.approx(0.75, abs=0.01)
    band_matches = matches.reshape(400, 32, 4).all(axis=2)
    assert band_matches.mean() == pytest.approx(0.75**4, abs=0.02)
    assert band_matches.any(axis=1).all()


def test_intersections_are_exact_for_rare_and_common_shingles():
    rng = np.random.default_rng(1)
    shingle_sets = [
        np.unique(rng.zipf(1.1, 9000) % 9000).astype(np.uint64) for _ in range(25)
    ]
    sizes = compute_intersection_sizes(shingle_sets)
    for m, n in zip(*np.nonzero(~np.eye(25, dtype=bool))):
        assert sizes[m, n] == len(np.intersect1d(shingle_sets[m], shingle_sets[n]))


def test_similarity_threshold_is_inclusive_and_grouping_is_transitive(spark):
    vocab = [f"w{n}" for n in range(900)]
    at_threshold = [vocab[:34], vocab[:44]]
    below_threshold = [vocab[100:134], vocab[100:145]]
    chain = [vocab[n : n + 104] for n in range(200, 700, 10)]
    records = list(enumerate(map(" ".join, at_threshold + below_threshold + chain)))
    groups = rows(
        find_near_duplicate_groups(create_corpus_df(spark, records)),
        "doc_id",
        "component_id",
    )
    assert [component for _, component in groups] == [0, 0, 2, 3, *[4] * len(chain)]


def test_finds_all_near_duplicates_in_skewed_lsh_buckets(spark, as_if_large):
    rng = random.Random(2)
    original = " ".join(words(rng, 150))
    passage = " ".join(words(rng, 60))
    texts = [replace_random_words(rng, original, rng.randint(2, 7)) for _ in range(150)]
    texts += [
        f"{passage} {generate_sentence(rng, rng.randint(1, 40))}" for _ in range(80)
    ]
    texts += [original] * 40 + [generate_text(rng) for _ in range(10)]
    records = list(zip(rng.sample(range(1000), len(texts)), texts))
    result_df = find_near_duplicate_groups(
        create_corpus_df(spark, records), LshForestConfig(leaf_documents=4)
    )
    assert rows(result_df) == sort_records(brute_force.near_duplicates(records))


def test_large_groups_just_below_threshold_avoid_all_pairs_comparison(
    spark, monkeypatch
):
    rng = random.Random(5)
    shared_prefix = " ".join(words(rng, 250))
    originals = [f"{shared_prefix} {' '.join(words(rng, 46))}" for _ in range(3)]
    texts = [f"{original} copy{n}" for original in originals for n in range(120)]
    texts += [
        replace_random_words(rng, original, 11)
        for original in originals
        for _ in range(3)
    ]
    records = list(enumerate(texts))
    candidate_counts = []
    original_confirm = near_duplicates._confirm

    def confirm_spy(leaves_df, *args):
        candidate_counts.append(leaves_df.count())
        return original_confirm(leaves_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    config = LshForestConfig(leaf_documents=16)
    result_df = find_near_duplicate_groups(create_corpus_df(spark, records), config)
    assert rows(result_df) == sort_records(brute_force.near_duplicates(records))
    assert sum(candidate_counts) < 6 * config.trees * len(records)


def test_non_member_at_threshold_remains_candidate_for_large_group(spark):
    vocab = [f"w{n}" for n in range(200)]
    at_threshold, below_threshold = 40, 41
    texts = [vocab[:74]] * 40 + [vocab[10:84], vocab[11:85]] + [vocab[100:174]] * 20
    nodes = [(n, len(text) - 4, " ".join(text), 7, 1) for n, text in enumerate(texts)]
    schema = "node bigint, n_shingles bigint, text string, region bigint, weight bigint"
    nodes_df = create_df(spark, schema, nodes)
    components_df = create_df(
        spark, "node bigint, component bigint", [(n, 0) for n in range(40)]
    )
    leaves_df = build_remaining_leaves(
        nodes_df, components_df, nodes_df, LshForestConfig(leaf_shingles=8)
    )
    leaf_members = [
        set(row[1])
        for row in leaves_df.groupBy("leaf").agg({"node": "collect_set"}).collect()
    ]

    def get_candidates(node):
        return set().union(*(leaf for leaf in leaf_members if node in leaf))

    assert get_candidates(at_threshold) == set(range(62))
    assert get_candidates(below_threshold) <= set(
        range(40, 62)
    ) and at_threshold in get_candidates(below_threshold)


@pytest.mark.parametrize("room", [20_000, 50])
def test_cuckoo_filter_removes_only_deleted_items(room):
    items = np.random.default_rng(0).integers(-(2**63), 2**63, 40_000)
    retained = items[:8000]
    deleted = items[8000:16_000]
    absent = items[16_000:]
    cuckoo_filter = CuckooFilter.with_room_for(room)
    cuckoo_filter.insert(items[:16_000])
    assert cuckoo_filter.contains(items[:16_000]).all()
    cuckoo_filter.delete(deleted)
    assert cuckoo_filter.contains(retained).all() and np.count_nonzero(
        cuckoo_filter.cells
    ) == len(retained)
    false_positive_rate = cuckoo_filter.contains(
        np.concatenate([deleted, absent])
    ).mean()
    assert false_positive_rate < (0.001 if room > 16_000 else 0.05)


def test_deleting_documents_reassigns_line_ownership(
    spark, as_if_large, tmp_path, monkeypatch
):
    monkeypatch.setattr(cuckoo, "ITEMS_PER_SHARD", 40)
    rng = random.Random(3)
    line_pool = [generate_sentence(rng) for _ in range(90)] + [
        "ninechars",
        "ten éharés",
        " TEN éHARéS\r",
    ]

    def generate_documents(ids):
        return [
            (n, "\n".join([*rng.choices(line_pool, k=4), "Found in every one"]))
            for n in ids
        ]

    index = LineIndex(spark, str(tmp_path / "index"))
    indexed_records = []

    def insert(records):
        index.insert(create_corpus_df(spark, records))
        indexed_records.extend(records)

    def delete(*ids):
        index.delete(create_df(spark, "doc_id bigint", [(n,) for n in ids]))
        indexed_records[:] = [
            record for record in indexed_records if record[0] not in ids
        ]

    def assert_matches_reference():
        expected = (
            (n, "\n".join(retained_lines))
            for n, _, retained_lines in brute_force.deduplicate_lines(indexed_records)
        )
        result_df = index.deduplicate(create_corpus_df(spark, indexed_records))
        assert rows(result_df, "doc_id", "text") == sort_records(expected)

    insert(generate_documents([*range(10, 50), None]))
    insert(generate_documents([1, 2, 60]))
    assert_matches_reference()
    delete(1, 2, 10, 11, 11, None, 999)
    assert_matches_reference()
    insert(generate_documents([1, *range(100, 130)]))
    delete(1, 12)
    assert_matches_reference()


@pytest.mark.parametrize("contexts_per_task", [2**15, 3])
def test_suffix_index_compacts_levels_and_finds_all_duplicates(
    spark, tmp_path, monkeypatch, contexts_per_task
):
    monkeypatch.setattr(suffix_dedup, "FREQUENT_COPIES", contexts_per_task)
    rng = random.Random(4)
    passages = [generate_text(rng, 1)[:size] for size in (30, 39, 40, 41, 90, 150)] + [
        "ab" * 60
    ]
    passages += ["".join(rng.choices("ab", k=size)) for size in (39, 40, 41, 300)]

    def generate_document_text():
        excerpts = (
            passage[rng.choice([0, 0, 9]) :] for passage in rng.choices(passages, k=2)
        )
        return "".join(
            generate_sentence(rng, rng.randint(1, 9)) + excerpt for excerpt in excerpts
        )

    records = [(n, generate_document_text()) for n in range(100)]
    index = SuffixIndex(spark, str(tmp_path / "index"), 40, contexts_per_task)
    for start in range(0, 100, 20):
        index.add(create_corpus_df(spark, records[start : start + 20]))
    size_classes = [size.bit_length() for size in index.level_sizes]
    assert len(size_classes) == len(set(size_classes)) <= 3

    actual = rows(
        index.remove_repeats(create_corpus_df(spark, records)),
        "doc_id",
        "removed",
        "remainder",
    )
    assert len(actual) == len(records)
    for (_, spans, remainder), (content, duplicate_mask) in zip(
        actual, brute_force.mark_duplicate_bytes(records, 40)
    ):
        assert [n for span in spans for n in range(*span)] == np.flatnonzero(
            duplicate_mask
        ).tolist()
        assert remainder == bytes(
            byte
            for byte, is_duplicate in zip(content, duplicate_mask)
            if not is_duplicate
        )


def test_merge_scan_shuffles_batch_but_not_stored_levels(
    spark, as_if_large, tmp_path, monkeypatch
):
    plans = []
    original_merge_scan = suffix_dedup._merge_scan

    def record_plan(prefixes, levels):
        plans.append(get_query_plan(original_merge_scan(prefixes, levels)))
        return original_merge_scan(prefixes, levels)

    monkeypatch.setattr(suffix_dedup, "_merge_scan", record_plan)
    index = SuffixIndex(spark, str(tmp_path / "index"))
    text = generate_text(random.Random(6))
    for doc_id in (1, 2):
        index.add(create_corpus_df(spark, [(doc_id, text)]))
    assert "SortMergeJoin" in plans[1] and "Bucketed: true" in plans[1]
    assert plans[1].count("hashpartitioning(") == 1

"""Compare corpus queries with brute-force references on sample, edge-case and empty tables."""

from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate

import duckdb
import pytest

from ledgerloom.llm import queries
from ledgerloom.plain_sql import load_plain_sql
from tests.llm import brute_force
from tests.llm.brute_force import crc32, token_ids
from tests.llm.corpora import read_records
from tests.support import sort_records, rows

EXPECTED_SCHEMAS = {
    "token_store": "doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint",
    "quality_scores": "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    "near_duplicates": "doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean",
    "quality_verdicts": (
        "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
        "n_repeat_words:bigint,base_failed:boolean,kept:boolean"
    ),
    "repeated_passages": (
        "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string"
    ),
    "shared_lines": "doc_id:bigint,n_lines:bigint,n_dropped:bigint,kept_sha256:string",
    "token_counts": "doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean",
    "packed_pieces": (
        "doc_id:bigint,start:bigint,length:bigint,ids_crc32:bigint,doc_tokens:bigint,"
        "sequence_id:bigint,offset:bigint"
    ),
    "benchmark_overlap": (
        "doc_id:bigint,n_words:bigint,n_hit:bigint,n_items:bigint,items_sha256:string,"
        "contaminated:boolean"
    ),
    "personal_data": (
        "doc_id:bigint,n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint,base_sha256:string,"
        "spans:string"
    ),
}


@pytest.fixture(scope="module")
def result_of(spark, corpus_dir):
    def run_query(name):
        result_df = getattr(queries, name)(spark, corpus_dir)
        assert result_df.schema.simpleString().startswith(
            f"struct<{EXPECTED_SCHEMAS[name]}"
        )
        return result_df.collect()

    with ThreadPoolExecutor(5) as pool:
        futures = {name: pool.submit(run_query, name) for name in EXPECTED_SCHEMAS}
    return lambda name: futures[name].result()


@pytest.fixture(scope="module")
def records(corpus_dir):
    return read_records(corpus_dir)


def assert_leading_columns_equal(actual, expected):
    expected = sort_records(expected)
    n_columns = len(expected[0]) if expected else 0
    assert sort_records(row[:n_columns] for row in actual) == expected


@pytest.mark.parametrize(
    "name",
    [
        "near_duplicates",
        "quality_verdicts",
        "repeated_passages",
        "shared_lines",
        "token_counts",
        "personal_data",
    ],
)
def test_query_matches_brute_force(result_of, records, name):
    assert_leading_columns_equal(result_of(name), getattr(brute_force, name)(records))


def test_benchmark_overlap_matches_brute_force(result_of, records, corpus_dir):
    expected = brute_force.benchmark_overlap(
        records, read_records(corpus_dir, "benchmark")
    )
    assert_leading_columns_equal(result_of("benchmark_overlap"), expected)


@pytest.mark.parametrize("query", [queries.shared_lines, queries.benchmark_overlap])
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.sql(
                f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
            )
        expected = sort_records(connection.sql(load_plain_sql(query)).fetchall())
    assert rows(query(spark, sample_dir)) == expected


def test_documents_failing_base_rules_are_never_kept(result_of):
    assert not any(
        row.kept and row.base_failed for row in result_of("quality_verdicts")
    )


def test_every_row_gets_a_quality_score(result_of, records):
    scored = result_of("quality_scores")
    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in records
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )


def test_token_store_returns_all_ids_in_order(result_of, records):
    stored = sorted(result_of("token_store"), key=lambda row: row.start)
    assert [row.start for row in stored] == [
        0,
        *accumulate(row.n_tokens for row in stored),
    ][:-1]
    assert [row[:1] for row in stored] == sort_records(row[:1] for row in records)
    expected = (
        (n, len(token_ids(text)) + 1, crc32([*token_ids(text), 0]))
        for n, text in records
    )
    assert sort_records(
        (r.doc_id, r.n_tokens, r.ids_crc32) for r in stored
    ) == sort_records(expected)


def test_packed_pieces_fill_sequences_with_every_token_once_in_order(
    result_of, records
):
    pieces = sorted(
        result_of("packed_pieces"), key=lambda row: (row.sequence_id, row.offset)
    )
    sequence_lengths, documents = defaultdict(int), []
    for piece in pieces:
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
        if piece.start == 0:
            documents.append([])
        assert piece.start == sum(previous.length for previous in documents[-1])
        documents[-1].append(piece)
    assert all(length <= 2048 for length in sequence_lengths.values())
    assert sum(sequence_lengths.values()) >= 0.98 * 2048 * (len(sequence_lengths) - 1)

    assert [doc_pieces[0][:1] for doc_pieces in documents] == sort_records(
        row[:1] for row in records
    )
    unmatched_ids_by_doc = defaultdict(list)
    for doc_id, text in records:
        unmatched_ids_by_doc[doc_id].append([*token_ids(text), 1])
    for doc_pieces in documents:
        candidates = unmatched_ids_by_doc[doc_pieces[0].doc_id]
        matches = [
            ids
            for ids in candidates
            if len(ids)
            == doc_pieces[0].doc_tokens
            == sum(piece.length for piece in doc_pieces)
            and all(
                crc32(ids[p.start : p.start + p.length]) == p.ids_crc32
                for p in doc_pieces
            )
        ]
        candidates.remove(matches[0])

"""Tests for the corpus pipeline, validating each stage against its own input."""

import random
from collections import Counter

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpora import (
    create_corpus_df,
    replace_random_words,
    generate_text,
    read_records,
    generate_sentence,
    words,
    write_tables,
)
from tests.support import sort_records, rows


def test_each_stage_matches_reference_on_previous_stage_output(
    spark, corpus_dir, tmp_path
):
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    expected_dtypes = docs_df.dtypes
    stage_records = [read_records(corpus_dir)]
    passthrough_values = set(rows(docs_df.drop("text", "n_chars")))
    for stage_name, stage_fn in corpus_pipeline.STAGES[:-1]:
        stage_fn(spark, docs_df, corpus_dir).write.parquet(str(tmp_path / stage_name))
        docs_df = spark.read.parquet(str(tmp_path / stage_name))
        assert (
            docs_df.dtypes == expected_dtypes
            and set(rows(docs_df.drop("text", "n_chars"))) <= passthrough_values
        )
        stage_records.append(rows(docs_df, "doc_id", "text"))
    raw, quality_filtered, line_deduped, doc_deduped, decontaminated = stage_records

    quality_results = zip(raw, brute_force.quality_verdicts(raw))
    passing = [row for row, (*_, failed) in quality_results if not failed]
    assert Counter(quality_filtered) <= Counter(passing) and len(
        quality_filtered
    ) >= 0.85 * len(passing)

    line_results = brute_force.deduplicate_lines(quality_filtered)
    assert line_deduped == sort_records(
        (n, "\n".join(retained_lines)) for n, _, retained_lines in line_results
    )

    groups = list(brute_force.near_duplicates(line_deduped))
    assert len(doc_deduped) == round(sum(1 / size for *_, size in groups))
    assert set(doc_deduped) <= {
        row for row, group in zip(line_deduped, groups) if group[3]
    }

    overlaps = brute_force.benchmark_overlap(
        doc_deduped, read_records(corpus_dir, "benchmark")
    )
    assert decontaminated == [
        row for row, overlap in zip(doc_deduped, overlaps) if not overlap[-1]
    ]

    first_chunks_df = corpus_pipeline.pack(spark, docs_df, corpus_dir).filter(
        "start = 0"
    )
    expected_token_counts = (
        (n, len(brute_force.token_ids(text)) + 1) for n, text in decontaminated
    )
    assert rows(first_chunks_df, "doc_id", "doc_tokens") == sort_records(
        expected_token_counts
    )


def test_excludes_duplicate_contaminated_and_low_quality_documents(spark, tmp_path):
    rng = random.Random(10)
    single_line_text = generate_sentence(rng, 120)
    benchmark_text = generate_sentence(rng, 25)
    clean_records = [
        (1, single_line_text),
        *((n, generate_text(rng)) for n in range(2, 10)),
    ]
    bad_records = [
        (20, replace_random_words(rng, single_line_text, 1)),
        (21, f"{generate_text(rng)} {benchmark_text}"),
        (22, " | ".join(words(rng, 50))),
        (23, None),
    ]
    packed_df = corpus_pipeline.run(
        spark,
        write_tables(tmp_path, clean_records + bad_records, [(1, benchmark_text)]),
    )
    assert {row.doc_id for row in packed_df.collect()} == {n for n, _ in clean_records}


def test_keeps_one_row_per_group_with_tied_ids_and_duplicate_rows(spark):
    rng = random.Random(11)
    text_a = generate_text(rng)
    text_b = generate_text(rng)
    records = [
        (1, text_a),
        (1, text_a),
        (1, text_a + " more"),
        (None, text_a),
        (None, text_b),
    ] * 2
    deduped_df = corpus_pipeline.drop_near_copies(
        spark, create_corpus_df(spark, [*records, (5, None)]), ""
    )
    assert rows(deduped_df, "doc_id") == [(1,), (5,), (None,)]


def test_line_deduplication_updates_n_chars(spark):
    docs_df = create_corpus_df(
        spark, [(1, "a shared line"), (2, "own\nA shared line "), (3, None)]
    )
    deduped_df = corpus_pipeline.drop_shared_lines(
        spark, docs_df.selectExpr("*", "99L AS n_chars"), ""
    )
    assert rows(deduped_df, "doc_id", "n_chars") == [(1, 13), (2, 3), (3, None)]

"""Tests for benchmark contamination and PII detection. All addresses and numbers are synthetic."""

import random
from dataclasses import replace
from itertools import combinations

import pytest

from ledgerloom.llm import decontamination
from ledgerloom.llm.decontamination import find_contamination
from ledgerloom.llm.pii import find_personal_data
from ledgerloom.llm.pii_candidates import KINDS
from ledgerloom.llm.pii_examples import generate_examples
from ledgerloom.llm.pii_model import default_span_model, fit_span_model
from ledgerloom.llm.queries import benchmark_overlap, personal_data
from tests.llm import brute_force
from tests.llm.corpora import create_corpus_df, write_tables
from tests.support import create_df, sort_records, get_query_plan, rows

REDACTION_CASES = {
    "Mail ann@example.org or bob [at] example [dot] com.": "Mail <email> or <email>.",
    "😀 ring (212) 555-0147, é +1 (212) 555-0199 today": "😀 ring <phone>, é <phone> today",
    "two cards 4111111111111111 5500005555555559 here": "two cards <card> <card> here",
    "from 2001:db8::8a2e:7 and 192.0.2.1 at 10:15:30": "from <ip> and <ip> at 10:15:30",
    "SSN 000-12-3456, IBAN DE89370400440532013000.": "SSN <national_id>, IBAN <iban>.",
    "phone 2125550147": "phone <phone>",
    "overlapping 192.0.2.1@example.org rules": "overlapping <ip> rules",
}
NON_PII_TEXTS = [
    "order 2125550147",
    "born 1987-03-12, active 2001-2019, worth 1.250.000 EUR",
    "ISBN 978-3-1614-8410-0 and the number 1694893019727317",
    "",
    None,
]


def test_finds_windows_of_every_length_with_tied_fingerprints(
    spark, any_size, tmp_path
):
    rng = random.Random(8)

    def random_text(n_words):
        letters = rng.choices("aAbÉ", k=n_words)
        separators = rng.choices([" ", ", ", "_\n"], k=n_words)
        return "".join(
            letter + separator for letter, separator in zip(letters, separators)
        )

    benchmark = [(size, random_text(size)) for size in [*range(2, 14), 300]] + [
        (1, "É"),
        (0, "é"),
    ]
    records = [(n, random_text(rng.randint(0, 120))) for n in range(50)]
    records += [(100 + n, item) for n, item in benchmark] + [
        (99, benchmark[-3][1][:20])
    ]
    result_df = benchmark_overlap(spark, write_tables(tmp_path, records, benchmark))
    assert rows(result_df) == sort_records(
        brute_force.benchmark_overlap(records, benchmark)
    )


def test_winnowing_runs_once_without_shuffling_documents(spark, monkeypatch):
    staged_dfs = []
    original_stage = decontamination.stage
    monkeypatch.setattr(
        decontamination, "stage", lambda df: staged_dfs.append(df) or original_stage(df)
    )
    empty_df = create_df(spark, "item_id bigint, text string", [])
    assert rows(
        find_contamination(create_corpus_df(spark, [(1, "a b")]), empty_df)
    ) == [(1, 2, 0, [], [])]
    plan = get_query_plan(staged_dfs[-1])
    assert "Arrow" not in plan and "Python" not in plan
    assert "hashpartitioning(row_id" not in plan and plan.count("translate(") == 1


def test_redaction_depends_on_context_and_format(spark):
    expected = {**REDACTION_CASES, **{text: text for text in NON_PII_TEXTS}}
    result_df = find_personal_data(create_corpus_df(spark, enumerate(expected)))
    assert dict(result_df.select("text", "redacted").collect()) == expected
    assert not any(
        node in get_query_plan(result_df) for node in ("Exchange", "Python", "Arrow")
    )


def test_redaction_precision_and_recall_on_held_out_examples(spark):
    held_out = list(generate_examples(7500))[6000:]
    result_df = find_personal_data(
        create_corpus_df(spark, enumerate(example["text"] for example in held_out))
    )
    pairs = [
        (
            {(s.start, s.end) for s in spans},
            {(s["start"], s["end"]) for s in example["spans"]},
        )
        for (_, spans), example in zip(rows(result_df, "doc_id", "spans"), held_out)
        if not any(span.by_rule for span in spans)
    ]
    true_positives = sum(len(predicted & expected) for predicted, expected in pairs)
    assert true_positives >= 0.95 * sum(len(predicted) for predicted, _ in pairs)
    assert true_positives >= 0.95 * sum(len(expected) for _, expected in pairs)


def test_custom_model_learns_from_training_examples(spark):
    training_df = spark.range(1_000_000, 1_000_300).selectExpr(
        "IF(id % 2 = 0, 'order ', 'phone ') || id AS text",
        "IF(id % 2 = 0, array(struct('phone' AS kind, 6 AS start, 13 AS end)), array()) AS spans",
    )
    docs_df = create_corpus_df(spark, [(1, "order 7654321"), (2, "phone 7654321")])
    result_df = find_personal_data(docs_df, fit_span_model(training_df))
    assert rows(result_df, "redacted") == [("order <phone>",), ("phone 7654321",)]


def test_resolves_overlaps_between_non_adjacent_spans(spark):
    rng = random.Random(12)
    parts = [
        "2125550147",
        "4111 1111",
        "192.0.2.1",
        "000-12-3456",
        "+1",
        "a@b.c",
        *"  .-_x",
    ]
    texts = ["".join(rng.choices(parts, k=80)) for _ in range(50)]
    long_address = "tel.2125550147_" * 30 + "@example.org"
    accept_all_model = replace(
        default_span_model(spark), thresholds=dict.fromkeys(KINDS, 0.0)
    )
    docs_df = create_corpus_df(
        spark, enumerate([f"{long_address} or 2125550199", *texts])
    )
    spans_by_doc = [
        spans
        for _, spans in rows(
            find_personal_data(docs_df, accept_all_model), "doc_id", "spans"
        )
    ]

    assert [(span.start, span.end) for span in spans_by_doc[0]] == [
        (0, 462),
        (466, 476),
    ]
    for first, second in (
        pair for spans in spans_by_doc for pair in combinations(spans, 2)
    ):
        assert first.end <= second.start or first.by_rule and second.by_rule


def test_pii_rules_match_reference_patterns(spark, tmp_path):
    rng = random.Random(9)
    parts = [
        *"@@..+- ()_aé😀",
        "0",
        "25",
        "256",
        "007",
        "1.2.",
        "a@b.c",
        "4111 1111 1111 1111",
    ]
    records = [(n, "".join(rng.choices(parts, k=200))) for n in range(200)]
    records += [
        (200, "a@b.c_d@e.f " * 700),
        (201, "0000000000000001.2.3.4 99999999999.1.1.1"),
    ]
    result_df = personal_data(spark, write_tables(tmp_path, records))
    assert rows(result_df.drop("spans")) == sort_records(
        brute_force.personal_data(records)
    )


@pytest.mark.parametrize("unit", ["7", "7 ", "a", "a.", "+1("])
def test_long_repetitive_input_does_not_overflow_or_hang(spark, unit):
    text = unit * 100_000 + " x@example.org"
    result_df = find_personal_data(create_corpus_df(spark, [(1, text)]))
    assert rows(result_df, "right(redacted, 8)") == [(" <email>",)]

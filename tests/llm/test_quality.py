"""Tests for the additive quality model and the CRF line classifier."""

import random
import zlib
from itertools import pairwise, product

import numpy as np

from ledgerloom.llm import queries
from ledgerloom.llm.additive_model import fit_additive_model
from ledgerloom.llm.crf import UNKNOWN, ChainCrf, fit_crf
from ledgerloom.llm.line_quality import fit_line_model, assess_document_quality
from ledgerloom.llm.quality_scores import score_quality
from tests.llm.corpora import (
    create_corpus_df,
    generate_text,
    read_records,
    generate_sentence,
    words,
    write_tables,
)
from tests.support import create_df, rows


def test_pairwise_interaction_is_required_to_learn_xor():
    features = np.random.default_rng(0).uniform(-1, 1, (4000, 5))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(int)

    def compute_accuracy(model):
        return ((model.predict(features[3000:]) > 0.5) == labels[3000:]).mean()

    interaction_model = fit_additive_model(features[:3000], labels[:3000], pairs=1)
    assert interaction_model.terms[-1].features == (1, 3)
    assert compute_accuracy(interaction_model) > 0.95
    assert (
        compute_accuracy(fit_additive_model(features[:3000], labels[:3000], pairs=0))
        < 0.6
    )


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    labels = dict(read_records(sample_dir, "labels"))
    scored_rows = rows(queries.quality_scores(spark, sample_dir))
    held_out_ids = {
        n for n, _ in read_records(sample_dir) if zlib.crc32(str(n).encode()) % 5 == 0
    }
    assert {n for n, is_held_out, *_ in scored_rows if is_held_out} == held_out_ids
    is_correct = [
        labels[n] == predicted
        for n, _, _, predicted in scored_rows
        if n in held_out_ids & set(labels)
    ]
    assert np.mean(is_correct) >= 0.95

    flipped_labels = [
        (n, 1 - label if n in held_out_ids else label) for n, label in labels.items()
    ]
    flipped_dir = write_tables(
        tmp_path, read_records(sample_dir), labels=flipped_labels
    )
    assert rows(queries.quality_scores(spark, flipped_dir)) == scored_rows


def test_scores_default_to_one_half_without_labels(spark):
    labels_df = create_df(spark, "doc_id bigint, quality int", [])
    scores_df = score_quality(
        create_corpus_df(spark, [(1, "Some text."), (2, None)]), labels_df
    )
    assert rows(scores_df) == [(1, 0.5), (2, 0.5)]


def test_viterbi_finds_highest_scoring_label_sequence():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 1, 3, 10])
    for _ in range(50):
        model = ChainCrf(rng.normal(size=3), 2 * rng.normal(size=(2, 2)))
        features, expected = rng.normal(size=(10, 3)), []
        for start, end in pairwise(offsets):
            scores = {
                labels: features[start:end] @ model.weights @ labels
                + sum(model.transitions[transition] for transition in pairwise(labels))
                for labels in product((0, 1), repeat=end - start)
            }
            expected += max(scores, key=scores.get)
        assert model.viterbi(features, offsets).tolist() == expected


def test_crf_learns_transitions_from_partial_labels():
    rng = np.random.default_rng(1)
    true_labels = (
        np.cumsum(rng.random((300, 20)) < 0.05, axis=1) + np.arange(300)[:, None]
    ) % 2
    features = (true_labels - 0.5 + rng.normal(0, 0.7, true_labels.shape))[..., None]
    partial_labels = np.where(rng.random(true_labels.shape) < 0.6, true_labels, UNKNOWN)
    model = fit_crf(
        list(zip(features, partial_labels))[:200],
        ChainCrf(np.zeros(1), np.zeros((2, 2))),
    )
    predictions = model.viterbi(features[200:].reshape(-1, 1), np.arange(0, 2001, 20))
    baseline_predictions = features[200:].ravel() > 0
    held_out_labels = true_labels[200:].ravel()
    assert (
        (predictions == held_out_labels).mean()
        > 0.9
        > (baseline_predictions == held_out_labels).mean()
    )


def test_filters_documents_by_content_ratio(spark):
    rng = random.Random(5)
    menu = "Home\nNews | Sport | Weather | Contact\nSign in"
    noise = "\n".join(
        " ".join(f"{word}###" for word in words(rng, 15)) for _ in range(8)
    )
    texts = [
        f"{menu}\n{generate_text(rng, 2)}\n\n{generate_text(rng, 1)}\nAll rights reserved.\nPrivacy policy",
        "\n".join(generate_sentence(rng, 2) for _ in range(30)),
        " ".join(words(rng, 60)),
        f"{generate_text(rng, 1)}\n{noise}",
        " ".join(f"{word.upper()}!!" for word in words(rng, 60)),
        " | ".join(words(rng, 40)),
        f"{generate_sentence(rng)}\n"
        + " ".join(word for word in words(rng, 20) for _ in range(4)),
    ]
    quality_df = assess_document_quality(create_corpus_df(spark, enumerate(texts)))
    _, failed_flags, kept_flags, line_labels = zip(
        *rows(quality_df, "doc_id", "base_failed", "kept", "line_is_content")
    )
    assert not any(failed_flags)
    assert kept_flags == (True,) * 3 + (False,) * 4
    assert line_labels[0] == [False] * 3 + [True] * 4 + [False] * 2


def test_manual_line_labels_override_heuristics(spark):
    rng = random.Random(6)
    numeric_records = [
        (n, " ".join(str(rng.randrange(10**5)) for _ in range(30))) for n in range(40)
    ]
    docs_df = create_corpus_df(spark, numeric_records)
    model = fit_line_model(
        docs_df.selectExpr("*", "array(1) AS truth"), labels_column="truth"
    )
    assert assess_document_quality(docs_df, model).filter("kept").count() == 40
    assert assess_document_quality(docs_df).filter("kept").count() == 0


def test_quality_filter_matches_labels(spark, sample_dir):
    labels = dict(read_records(sample_dir, "labels"))
    quality_rows = (
        queries.quality_verdicts(spark, sample_dir).filter("NOT base_failed").collect()
    )
    is_correct = [
        row.kept == labels[row.doc_id] for row in quality_rows if row.doc_id in labels
    ]
    assert np.mean(is_correct) > 0.98

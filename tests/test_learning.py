"""Tests for model quality on held-out or synthetic data, and checks against data leakage."""

import json
import math
import re
import statistics
from collections import Counter, defaultdict
from datetime import date
from fractions import Fraction

import pytest

from ledgerloom import settings
from ledgerloom.errors import MissingInputError
from ledgerloom.learning import anomalies, categories, forecast, peers, queries
from ledgerloom.operators.entries import add_typed_columns
from tests.support import create_df, ledger, get_query_plan, rows, run_reference_sql


def test_top_one_percent_of_anomaly_scores_captures_outliers(spark, sample_dir):
    scores = queries.entry_anomaly_scores(spark, sample_dir).collect()
    ranked = sorted(scores, key=lambda entry: (-entry.score, entry.row_no))
    flagged = {entry.row_no for entry in scores if entry.flagged}
    assert flagged == {entry.row_no for entry in ranked[: math.ceil(len(scores) / 100)]}
    assert all(math.isfinite(entry.score) for entry in scores)

    ratios_to_median = run_reference_sql(
        sample_dir, queries.entry_anomaly_scores, "sizes_against_item_median"
    )
    outliers = {row_no for row_no, ratio in ratios_to_median if ratio >= 30}
    assert len(scores) == len(ratios_to_median)
    assert outliers and len(outliers & flagged) >= 0.8 * len(outliers)


def test_amount_is_scored_relative_to_item_and_institution(
    spark, tmp_path, as_if_large
):
    def create_entry(institution, item, amount):
        return {"instituicao": institution, "codigo_item": item, "valor": amount}

    test_entries = [
        create_entry("small", "", "-200"),
        create_entry("large", "", "200"),
        create_entry("small", "rent", "900"),
    ]
    inliers = [
        create_entry("small", "nan", "10"),
        create_entry("small", "rent", "900"),
    ] * 60
    inliers += [create_entry("large", None, "20")] * 40
    unscorable_entries = [
        create_entry("small", "rent", amount) for amount in (None, "0", "R$ 5")
    ]
    features_df = anomalies.prepare_model_input(
        add_typed_columns(ledger(spark, *test_entries, *inliers, *unscorable_entries))
    )
    anomalies.fit(features_df, str(tmp_path))
    scores = dict(rows(anomalies.score(features_df, str(tmp_path)), "row_no", "score"))
    assert len(scores) == len(test_entries) + len(inliers)
    assert scores.pop(1) > scores.pop(2) > max(scores.values()) > scores[3] == 0


def test_tied_scores_are_flagged_in_row_order(spark, as_if_large):
    scores_df = create_df(
        spark, "row_no bigint, score double", [(n, float(n == 7)) for n in range(21)]
    )
    flagged_df = anomalies.flag_top_scores(scores_df, Fraction(1, 10)).filter("flagged")
    assert rows(flagged_df, "row_no") == [(0,), (1,), (7,)]


def test_classifier_beats_majority_class_baseline_on_held_out_entries(
    spark, sample_dir, tmp_path
):
    predictions = queries.suggest_category(
        spark, sample_dir, str(tmp_path / "model")
    ).collect()
    entries = run_reference_sql(sample_dir, queries.suggest_category, "training_split")
    label_counts = Counter(label for _, label, is_training in entries if is_training)
    held_out = [
        (row_no, label) for row_no, label, is_training in entries if not is_training
    ]
    assert sorted((p.row_no, p.booked_category) for p in predictions) == held_out
    assert all(
        p.suggested_category in label_counts and 0 <= p.confidence <= 1
        for p in predictions
    )

    labeled = [p for p in predictions if p.booked_category]
    accuracy = statistics.mean(
        p.suggested_category == p.booked_category for p in labeled
    )
    baseline = statistics.mean(
        p.booked_category == max(label_counts, key=label_counts.get) for p in labeled
    )
    assert accuracy >= baseline + 0.3
    metrics = json.loads((tmp_path / "model" / "accuracy.json").read_text())
    assert metrics == {"checked": len(labeled), "accuracy": pytest.approx(accuracy)}


def test_classifier_uses_memo_without_label_leakage(spark, tmp_path):
    def create_features_df(*entries):
        return categories.add_category_features(
            add_typed_columns(ledger(spark, *entries))
        )

    model_path = str(tmp_path / "model")
    train_rows = [
        ("Dízimo do mês", "1.1"),
        ("Conta de luz", "2.2"),
        (None, "2.2"),
        ("感謝", "2.2"),
    ]
    categories.fit(
        create_features_df(
            *({"historico": m, "codigo_categoria": c} for m, c in train_rows)
        ),
        model_path,
    )
    test_df = create_features_df(
        *(
            {
                "historico": memo,
                "codigo_categoria": code,
                "codigo_item": code,
                "item": code,
            }
            for memo in ("DIZIMO", "x " * 5000 + "luz", None)
            for code in ("1.1", "2.2", "nan")
        )
    )
    predictions = (
        categories.predict_categories(test_df, model_path).orderBy("row_no").collect()
    )
    assert [p.suggested_category for p in predictions] == ["1.1"] * 3 + ["2.2"] * 6
    assert len({p.confidence for p in predictions}) == 3


def test_classifier_fit_raises_on_empty_training_set(spark, tmp_path):
    with pytest.raises(MissingInputError):
        categories.fit(
            categories.add_category_features(add_typed_columns(ledger(spark))),
            str(tmp_path),
        )


def test_forecast_beats_last_month_and_zero_baselines(spark, sample_dir):
    monthly_flows = run_reference_sql(
        sample_dir, queries.cash_forecast, "monthly_flows"
    )
    actuals = defaultdict(
        lambda: (0, 0), {(name, month): flows for name, month, *flows in monthly_flows}
    )
    errors = Counter()
    for row in queries.cash_forecast(spark, sample_dir).collect():
        for flow_index, flow in enumerate(("inflow", "outflow")):
            actual = actuals[row.instituicao, row.month_start][flow_index]
            assert row[f"actual_{flow}"] == actual
            errors["model"] += abs(row[f"forecast_{flow}"] - float(actual))
            errors["repeat"] += abs(
                actuals[row.instituicao, date(2026, 9, 1)][flow_index] - actual
            )
            errors["zero"] += actual
    assert errors["model"] < min(errors["repeat"], errors["zero"])


def test_forecast_ignores_entries_outside_training_window(spark):
    def run_forecast(*entries):
        typed_df = add_typed_columns(ledger(spark, *entries))
        forecast_df = forecast.forecast_cash(
            typed_df, date(2026, 7, 1), date(2026, 10, 1), 2
        )
        return rows(
            forecast_df,
            "instituicao",
            "month_start",
            "forecast_inflow",
            "forecast_outflow",
        )

    history = [
        {"data_lancamento": f"1/{month}/2026", "valor": "100"} for month in (7, 8, 9)
    ]
    out_of_window = [
        {"instituicao": name, "data_lancamento": entry_date, "valor": "-9999"}
        for name in "AB"
        for entry_date in ("30/06/2026", "01/10/2026", "")
    ]
    expected = [("A", date(2026, month, 1), 100.0, 0.0) for month in (10, 11)]
    assert run_forecast(*history) == run_forecast(*history, *out_of_window) == expected


def test_institutions_are_assigned_to_nearest_centroid(spark, data_dir):
    counts, query = defaultdict(Counter), queries.institution_peer_groups
    for name, code, count in run_reference_sql(
        data_dir, query, "payments_per_category"
    ):
        counts[name][code] = count
    codes = sorted(set().union(*counts.values()))
    counts = {
        name: payments for name, payments in counts.items() if payments.total() >= 20
    }
    features = {
        name: [payments[code] / payments.total() for code in codes]
        for name, payments in counts.items()
    }

    assignments = query(spark, data_dir).collect()
    assert {r.instituicao: r.payments for r in assignments} == {
        n: counts[n].total() for n in features
    }
    clusters = {
        g: [features[r.instituicao] for r in assignments if r.peer_group == g]
        for g in range(1, 6)
    }
    assert all(clusters.values())
    centroids = {
        group: list(map(statistics.mean, zip(*vectors)))
        for group, vectors in clusters.items()
    }
    num_nearest = 0
    for row in assignments:
        distances = {
            group: math.dist(features[row.instituicao], c)
            for group, c in centroids.items()
        }
        assert row.distance == pytest.approx(distances[row.peer_group], abs=1e-6)
        num_nearest += distances[row.peer_group] <= min(distances.values()) + 1e-12
    assert num_nearest >= 0.95 * len(assignments)


def test_peer_groups_cluster_equal_distributions_and_exclude_small_institutions(spark):
    codes_by_institution = {"A": "xy", "B": "xxyy", "C": "xx", "D": "y"}
    records = (
        {"instituicao": name, "codigo_categoria": code, "valor": "-1"}
        for name, codes in codes_by_institution.items()
        for code in codes
    )
    entries_df = add_typed_columns(ledger(spark, *records))
    assignments = dict(
        rows(
            peers.assign_peer_groups(entries_df, min_payments=2),
            "instituicao",
            "peer_group",
        )
    )
    assert (
        assignments.keys() == set("ABC")
        and assignments["A"] == assignments["B"] != assignments["C"]
    )
    assert rows(peers.assign_peer_groups(entries_df, min_payments=9)) == []


def test_rare_feature_in_large_vocabulary_determines_prediction(spark, tmp_path):
    common_df = spark.range(4).selectExpr(
        "IF(id < 2, 'a', 'b') AS booked_category",
        "array_append(transform(sequence(1, 70000), n -> string(n)), 'entry') AS clues",
    )
    rare_df = spark.sql(
        "VALUES ('a', array('only a', 'entry')), ('b', array('only b', 'entry'))"
    )
    categories.fit(common_df.union(rare_df), str(tmp_path))
    test_df = rare_df.selectExpr("ascii(col1) AS row_no", "col2 AS clues")
    predictions = rows(
        categories.predict_categories(test_df, str(tmp_path)),
        "row_no",
        "suggested_category",
    )
    assert predictions == [(ord("a"), "a"), (ord("b"), "b")]


def test_scoring_partition_count_scales_with_input_size(spark, tmp_path, any_size):
    num_labels = 100
    features_expr = "array(string(id % 7), 'entry') AS clues"
    train_df = spark.range(num_labels).selectExpr(
        "string(id) AS booked_category", features_expr
    )
    categories.fit(train_df, str(tmp_path))
    rows_per_task = settings.get_rows_per_task(spark)
    for num_entries in (rows_per_task, 10 * rows_per_task):
        test_df = spark.range(num_entries).selectExpr("id AS row_no", features_expr)
        plan = get_query_plan(categories.predict_categories(test_df, str(tmp_path)))
        assert not re.search(
            r"hashpartitioning\(row_no#\w+, \D", plan
        ), "scores are shuffled"
        lookup_partitions, agg_partitions = map(
            int, re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan)
        )
        assert (
            num_entries * num_labels / min(lookup_partitions, agg_partitions)
            <= 4 * rows_per_task
        )


def test_common_rare_and_unseen_features_match_reference_naive_bayes(
    spark, tmp_path, any_size
):
    def create_features(n):
        return [f"common {n % 2}", f"middling {n % 11}", f"rare {n}", "entry"]

    train_rows = [("abc"[n % 7 % 3], create_features(n)) for n in range(60)]
    test_rows = [(n, create_features(n)) for n in range(40, 80)]
    vocabulary = {feature for _, features in train_rows for feature in features}
    feature_counts_by_label = defaultdict(Counter)
    for label, features in train_rows:
        feature_counts_by_label[label].update(features)

    def compute_expected_prediction(row_no, features):
        scores = {}
        for label, counts in feature_counts_by_label.items():
            total = counts.total() + categories.SMOOTHING * len(vocabulary)
            likelihoods = (
                (counts[f] + categories.SMOOTHING) / total
                for f in features
                if f in vocabulary
            )
            scores[label] = counts["entry"] * math.prod(likelihoods)
        best_label = max(scores, key=scores.get)
        return (
            row_no,
            best_label,
            pytest.approx(scores[best_label] / sum(scores.values())),
        )

    train_df = spark.createDataFrame(
        train_rows, "booked_category string, clues array<string>"
    )
    categories.fit(train_df, str(tmp_path))
    test_df = spark.createDataFrame(test_rows, "row_no bigint, clues array<string>")
    predictions_df = categories.predict_categories(test_df, str(tmp_path))
    assert rows(predictions_df, "row_no", "suggested_category", "confidence") == [
        compute_expected_prediction(*row) for row in test_rows
    ]


def test_rare_category_codes_separate_peer_groups(spark):
    payments_df = spark.range(50).selectExpr(
        "string(id) AS instituicao",
        "explode(concat(sequence(1, 200), array_repeat(int(1000 + id % 5), 60))) AS code",
    )
    entries_df = payments_df.selectExpr(
        "*", "string(code) AS codigo_categoria", "-1 AS signed_amount"
    )
    groups_df = peers.assign_peer_groups(entries_df)
    assignments = set(
        rows(groups_df, "instituicao % 5", "peer_group", "distance < 1e-6")
    )
    assert (
        len(assignments)
        == len({group for _, group, at_centroid in assignments if at_centroid})
        == 5
    )

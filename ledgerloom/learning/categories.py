"""Naive Bayes prediction of an entry's category from its memo, supplier, type and amount.

The model is two count tables: one per feature (`clue`) and label, and one per label. Entries are
scored by joining to these tables, so there is no limit on the number of features or labels.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom import settings
from ledgerloom.errors import MissingInputError
from ledgerloom.functions.sql import exprs
from ledgerloom.functions.text import fold_upper, present_or_null
from ledgerloom.operators.joins import lookup_join
from ledgerloom.storage.scratch import stage, stage_with_size
from ledgerloom.storage.versions import Version

SMOOTHING = 0.1

# Added to every entry so that every label is a candidate for it.
_BIAS_FEATURE = "entry"

# Log values are summed as fixed-point integers, so results don't depend on summation order.
_FIXED_POINT_UNIT = 1e-9

# Score records are small, so this many count as one row toward the rows-per-task limit.
_SCORES_PER_ROW = 4


def _tokenize(column: str) -> str:
    return f"regexp_extract_all(coalesce({fold_upper(column)}, ''), '[A-Z]{{2,}}', 0)"


def add_category_features(entries: DataFrame) -> DataFrame:
    """Add the label (`booked_category`) and features (`clues`), which exclude category and item."""
    tokenized = entries.selectExpr(
        "*",
        f"{_tokenize('historico')} AS _memo",
        f"{_tokenize('fornecedor')} AS _supplier",
    )
    features_expr = """array_distinct(array_compact(concat(
        _memo,
        transform(_memo, (word, at) -> concat(word, ' ', get(_memo, at + 1))),
        transform(_supplier, word -> concat('supplier:', word)),
        array(
            concat('sign:', sinal),
            concat('method:', forma_pagamento),
            concat('origin:', origem),
            concat('centre:', centro_custo),
            concat('size:', floor(log2(abs(amount) + 1)))
        )
    )))"""
    return tokenized.selectExpr(
        "* EXCEPT (_memo, _supplier)",
        f"{present_or_null('codigo_categoria')} AS booked_category",
        f"array_append({features_expr}, '{_BIAS_FEATURE}') AS clues",
    )


def fit(training: DataFrame, model_path: str) -> None:
    """Train a model to predict `booked_category` from `clues`, and save it to `model_path`."""
    if training.isEmpty():
        raise MissingInputError("There is no categorised entry to learn from")
    store = Version(training.sparkSession, model_path)
    label_feature_pairs = training.selectExpr(
        "booked_category AS label", "explode(clues) AS clue"
    )
    counts = store.replace(
        "clues", label_feature_pairs.groupBy("clue", "label").count()
    )
    entry_count_expr = f"sum(IF(clue = '{_BIAS_FEATURE}', count, 0)) AS entries"
    label_aggs = exprs("sum(count) AS clue_uses", entry_count_expr)
    store.replace("labels", counts.groupBy("label").agg(*label_aggs))
    store.notes["vocabulary"] = counts.select("clue").distinct().count()
    store.commit()


def predict_categories(entries: DataFrame, model_path: str) -> DataFrame:
    """Add `suggested_category` and `confidence` using a saved model. Entries need a `row_no`.

    A label's baseline score assumes a zero count for each of the entry's in-vocabulary features.
    Only feature-label pairs seen in training are joined, and each adds its log-likelihood
    adjustment (`lift`). Ties are broken by the greatest label.
    """
    store = Version(entries.sparkSession, model_path)
    lift_expr = f"bigint(log1p(count / {SMOOTHING}D) / {_FIXED_POINT_UNIT}) AS lift"
    feature_lifts = (
        store.read("clues")
        .groupBy("clue")
        .agg(
            *exprs(
                f"collect_list(struct(label, {lift_expr})) AS lifts",
                "sum(count) AS uses",
            )
        )
    )
    labels = store.read("labels").selectExpr(
        "label",
        "entries",
        f"-ln(clue_uses / {SMOOTHING}D + {store.notes['vocabulary']}) AS unseen",
    )
    lift_totals = (
        _get_lifts_by_entry(entries, feature_lifts, max(labels.count(), 1))
        .selectExpr("row_no", "posexplode(lifts) AS (place, pair)")
        .groupBy("row_no", "pair.label")
        .agg(*exprs("sum(pair.lift) AS lift", "count_if(place = 0) AS known"))
    )
    score_expr = f"ln(c.entries) + known * c.unseen + c.lift * {_FIXED_POINT_UNIT}"
    score_struct = f"struct({score_expr} AS score, c.label AS label)"
    softmax_denominator = (
        "aggregate(ranked, 0D, (total, c) -> total + exp(c.score - ranked[0].score))"
    )
    predictions = (
        lookup_join(
            lift_totals, labels, ["label"], spread_by="row_no", weight="entries"
        )
        .groupBy("row_no")
        .agg(
            *exprs(
                "collect_list(struct(label, entries, unseen, lift)) AS rivals",
                "sum(known) AS known",
            )
        )
        .selectExpr(
            "row_no",
            f"sort_array(transform(rivals, c -> {score_struct}), false) AS ranked",
        )
        .selectExpr(
            "row_no",
            "ranked[0].label AS suggested_category",
            f"1 / {softmax_denominator} AS confidence",
        )
    )
    return entries.join(predictions, "row_no")


def _get_lifts_by_entry(
    entries: DataFrame, feature_lifts: DataFrame, num_labels: int
) -> DataFrame:
    """Return the `lifts` of each entry's in-vocabulary features, partitioned by `row_no`.

    The result also contains rows with null `lifts`. Each task aggregates one score per entry and
    label, so the partition count is based on the number of scores rather than input file size.
    The most frequent features have lifts for most labels, too many to shuffle with each entry, so
    a size-limited table of them is broadcast joined after repartitioning. Lifts for all other
    features are looked up first and shuffled with the entries.
    """
    spark = entries.sparkSession
    rows_per_task = settings.get_rows_per_task(spark)
    min_partitions = math.ceil(
        entries.count() * num_labels / (rows_per_task * _SCORES_PER_ROW)
    )
    num_partitions = max(min_partitions, spark.sparkContext.defaultParallelism)

    feature_lifts, size = stage_with_size(feature_lifts)
    top_features = feature_lifts.orderBy(F.desc("uses"), "clue").limit(
        rows_per_task // num_labels
    )
    common_lookup = F.broadcast(
        stage(top_features.selectExpr("clue", "lifts AS common_lifts"))
    )
    entry_features = entries.selectExpr("row_no", "explode(clues) AS clue")
    rare_entry_features, rare_lookup = (
        df.join(common_lookup, "clue", "left_anti")
        for df in (entry_features, feature_lifts)
    )
    rare_lifts = lookup_join(
        rare_entry_features,
        rare_lookup,
        ["clue"],
        spread_by="row_no",
        weight="uses",
        size=size,
        tasks=num_partitions,
        how="inner",
    )
    return (
        entries.select("row_no", "clues")
        .unionByName(rare_lifts.select("row_no", "lifts"), allowMissingColumns=True)
        .repartition(num_partitions, "row_no")
        .selectExpr("row_no", "lifts", "explode_outer(clues) AS clue")
        .join(common_lookup, "clue", "left")
        .selectExpr("row_no", "coalesce(lifts, common_lifts) AS lifts")
    )


def accuracy(predictions: DataFrame) -> dict[str, float | None]:
    """Return the number of predictions that have a `booked_category`, and their accuracy."""
    accuracy_expr = "avg(int(booked_category = suggested_category)) AS accuracy"
    return (
        predictions.selectExpr("count(booked_category) AS checked", accuracy_expr)
        .first()
        .asDict()
    )

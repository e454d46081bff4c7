"""Tests for the physical plan properties that scalability depends on."""

import re
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from ledgerloom.model.star import Star, build_star
from ledgerloom.model.wide import build_wide_star
from ledgerloom.operators.entries import filter_period
from ledgerloom.operators.rules import RuleSet
from ledgerloom.plans import bronze, gold, silver
from ledgerloom.plans import queries as plans
from ledgerloom.reports import queries as reports
from ledgerloom.reports.breakdowns import dashboard_cube
from ledgerloom.sources import queries as sources
from ledgerloom.sources.exports import latest_file_per_source
from ledgerloom.sources.tables import read_entries, read_ledger, read_table
from tests.support import (
    RUN_TIME,
    get_query_plan,
    rows,
    session_settings,
    run_reference_sql,
)


def get_plan_operators(df):
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


def count_operators_with_input(df, operator, column):
    """Count the plan operators of the given type that take `column` as input."""
    inputs = re.findall(rf"(?m)^\(\d+\) {operator}\b.*\n(Input.*)", get_query_plan(df))
    return sum(f"{column}#" in columns for columns in inputs)


def get_pushed_filters(df):
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        return " ".join(re.findall(r"PushedFilters: (.*)", get_query_plan(df)))


def test_filters_on_typed_entries_are_pushed_down(spark, sample_dir):
    filtered_df = read_entries(spark, sample_dir).filter("instituicao = 'A'")
    net_amount_df = filtered_df.selectExpr("sum(signed_amount)")
    assert "EqualTo(instituicao,A)" in get_pushed_filters(net_amount_df)
    period_df = plans.filter_period(spark, sample_dir)
    assert "StringContains(data_lancamento,2025)" in get_pushed_filters(period_df)


def test_date_filters_are_pushed_down_to_gold_and_silver(spark, sample_dir, tmp_path):
    ledger_df = read_ledger(spark, sample_dir)
    date_range = (date(2025, 6, 1), date(2025, 6, 30))
    gold.write_gold(build_star(ledger_df, RUN_TIME), str(tmp_path / "gold"), RUN_TIME)
    gold_df = gold.read_gold(spark, str(tmp_path / "gold")).entries()
    for stored_df in (
        gold_df,
        silver.write_by_date(ledger_df, str(tmp_path / "typed")),
    ):
        period_df = filter_period(stored_df, *date_range)
        assert "LessThanOrEqual(entry_date,2025-06-30)" in get_pushed_filters(period_df)
        assert rows(period_df, "row_no") == rows(
            filter_period(ledger_df, *date_range), "row_no"
        )


def test_latest_file_selection_does_not_sort_or_aggregate_file_bytes(
    spark, sample_dir, any_size, tmp_path
):
    files_df = read_table(spark, sample_dir, "export_files")
    institutions_df = read_table(spark, sample_dir, "institutions")
    latest_df = latest_file_per_source(files_df, institutions_df)
    sort_and_agg_nodes = re.findall(
        r"(?m)^\(\d+\) \w*(?:Sort|Aggregate).*(?:\n.+)*", get_query_plan(latest_df)
    )
    assert "file_bytes" not in "".join(sort_and_agg_nodes)
    expected = run_reference_sql(sample_dir, sources.latest_file_per_source)
    assert rows(latest_df, "source_id", "file_id") == [
        (row[0], row[2]) for row in expected
    ]

    path = str(tmp_path)
    bronze.land_bronze(files_df, institutions_df, path, RUN_TIME)
    archive_df = bronze.read_archive(spark, path)
    listing_df = bronze.list_bronze(spark, path)
    assert "EqualTo(landing,1)" in get_pushed_filters(
        latest_file_per_source(archive_df, institutions_df, listing_df)
    )


def test_daily_snapshot_write_shuffles_and_sorts_payload_once(
    spark, sample_dir, tmp_path, monkeypatch
):
    dfs_by_path = {}
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path, **options):
        dfs_by_path[path] = writer._df
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    silver.write_daily_snapshots(
        read_table(spark, sample_dir, "snapshot_rows"), str(tmp_path)
    )
    written_df = dfs_by_path[str(tmp_path)]
    assert count_operators_with_input(written_df, "Exchange", "historico") == 1
    assert count_operators_with_input(written_df, "Sort", "historico") == 1
    assert count_operators_with_input(written_df, "HashAggregate", "historico") == 0


def test_category_report_does_not_rescan_ledger(spark, sample_dir):
    input_files = reports.statement_direct(spark, sample_dir).inputFiles()
    assert not any("ledger_entries" in file for file in input_files)


def test_report_prunes_columns_and_shuffles_once(spark, sample_dir):
    report_df = reports.by_payment_method(spark, sample_dir)
    assert (
        "ReadSchema: struct<tipo:string,forma_pagamento:string,valor:string>"
        in get_query_plan(report_df)
    )
    assert get_plan_operators(report_df).count("Exchange") == 1


def test_dashboard_cube_shuffles_amounts_once_and_suppliers_once(spark, sample_dir):
    cube_df = dashboard_cube(read_entries(spark, sample_dir))
    assert get_plan_operators(cube_df).count("Exchange") == 2
    assert count_operators_with_input(cube_df, "Exchange", "sum") == 1
    assert count_operators_with_input(cube_df, "Exchange", "fornecedor") == 1


def test_listing_filters_are_pushed_down(spark, sample_dir):
    plan = get_query_plan(sources.bronze_selection_audit(spark, sample_dir))
    assert (
        "StringStartsWith(object_path,bronze/)" in plan
        and "GreaterThan(size_bytes,0)" in plan
    )


@pytest.mark.parametrize(
    "query", [reports.supplier_spend, sources.bronze_selection_audit]
)
def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, query):
    assert get_plan_operators(query(spark, sample_dir)).count("WindowGroupLimit") == 2


@pytest.mark.parametrize("query", [plans.filter_period, reports.cash_trend])
def test_date_filter_parses_date_only_once(spark, sample_dir, query):
    assert get_query_plan(query(spark, sample_dir)).count("$3-$2-$1") == 1


def test_cleansing_uses_no_python_udfs(spark, sample_dir):
    assert "Python" not in get_query_plan(plans.cleanse_cells(spark, sample_dir))


def test_small_dimensions_are_broadcast_without_shuffling_fact(spark, sample_dir):
    operators = get_plan_operators(
        build_star(read_ledger(spark, sample_dir), RUN_TIME).fact
    )
    assert operators.count("BroadcastHashJoin") == 8 and "Exchange" not in operators


def test_wide_fact_codegen_stays_under_jit_method_size_limit(spark, sample_dir, capsys):
    fact_df = build_wide_star(read_ledger(spark, sample_dir), RuleSet(), RUN_TIME).fact
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        fact_df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


@pytest.mark.parametrize("join", ["period_filter", "star_labels"])
def test_skewed_join_key_is_distributed_across_partitions(spark, as_if_large, join):
    entries_df = spark.range(0, 40_000, numPartitions=8).selectExpr(
        "id AS row_no",
        "IF(id % 10 = 0, id % 100, 0) AS sk_instituicao",
        "string(sk_instituicao) AS instituicao",
        "'1/1/2025' AS data_lancamento",
    )
    institutions_df = spark.range(100).selectExpr(
        "id AS sk_instituicao", "string(id) AS instituicao"
    )
    if join == "period_filter":
        joined_df = filter_period(
            entries_df, date(2025, 1, 1), date(2025, 1, 1), institutions_df
        )
    else:
        entry_types_df = spark.range(100).selectExpr(
            "id AS sk_tipo_lancamento", "'' AS tipo_lancamento"
        )
        fact_df = entries_df.selectExpr(
            "sk_instituicao",
            "row_no % 100 sk_tipo_lancamento",
            "now() data",
            "row_no valor",
        )
        star = Star(
            {"dim_instituicao": institutions_df, "dim_tipo_lancamento": entry_types_df},
            fact_df,
        )
        joined_df = star.entries()
    row_counts = Counter(rows(joined_df, "spark_partition_id()", "instituicao"))
    assert row_counts.total() == 40_000 and max(row_counts.values()) < 15_000

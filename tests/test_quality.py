"""Tests for data quality checks and for report parity between the star schema and the ledger."""

from dataclasses import replace

import pytest

from ledgerloom.errors import MissingInputError
from ledgerloom.ledger import REQUIRED_HEADERS
from ledgerloom.model import dimensions as dims
from ledgerloom.model.star import Star, build_star
from ledgerloom.model.wide import build_wide_star
from ledgerloom.operators.entries import add_typed_columns
from ledgerloom.operators.rules import RuleSet
from ledgerloom.plans import queries as plans
from ledgerloom.plans.gold import read_gold
from ledgerloom.quality import queries, star_checks
from ledgerloom.quality.validation import validate_wide_star
from ledgerloom.reports.breakdowns import by_cost_center
from ledgerloom.reports.statements import monthly_cash_flow
from ledgerloom.sources.tables import read_ledger
from ledgerloom.storage.scratch import stage
from tests.conftest import LARGE_DATA_SETTINGS
from tests.support import RUN_TIME, create_df, ledger, rows, session_settings


@pytest.fixture(scope="module")
def silver(spark, awkward_dir):
    return read_ledger(spark, awkward_dir)


@pytest.fixture(scope="module")
def star(spark, silver):
    dimensions = [dims.INSTITUTION, dims.ENTRY_TYPE, dims.CATEGORY, dims.TIME]
    with session_settings(spark, LARGE_DATA_SETTINGS):
        base_star = build_star(silver, RUN_TIME, dimensions)
        return replace(base_star, fact=stage(base_star.fact))


def test_star_report_matches_ledger_report(silver, star):
    star_report_df = monthly_cash_flow(star.entries("dim_categoria"))
    assert rows(star_report_df) == rows(monthly_cash_flow(add_typed_columns(silver)))


def test_wide_star_report_matches_ledger_report_with_minimal_columns(silver):
    minimal_df = silver.selectExpr(
        "row_no", "instituicao", *REQUIRED_HEADERS, "'+' AS sinal"
    )
    wide_star = build_wide_star(minimal_df, RuleSet(), RUN_TIME)
    star_report_df = by_cost_center(wide_star.entries("dim_centro_custo"))
    assert rows(star_report_df) == rows(by_cost_center(add_typed_columns(minimal_df)))


def test_reconciliation_locates_missing_rows(silver, star):
    incomplete_star = replace(star, fact=star.fact.filter("NOT year(data) <=> 2026"))
    result_df = star_checks.reconcile_totals(
        add_typed_columns(silver), incomplete_star.entries()
    )
    assert set(rows(result_df, "ano <=> 2026", "status")) == {
        (True, "FAIL"),
        (False, "PASS"),
    }


def test_reference_check_distinguishes_orphaned_and_reassigned_keys(spark):
    def create_dimensions(*members):
        return {"dim_conta": create_df(spark, "sk_conta bigint, conta string", members)}

    fact_df = create_df(
        spark, "sk_conta bigint", [(1,), (2,), (2,), (3,), (3,), (3,), (None,)]
    )
    loaded = Star(create_dimensions((1, "a"), (1, "a"), (2, "c")), fact_df)
    result = star_checks.check_references(
        loaded, create_dimensions((1, "a"), (2, "b"), (3, "c"))
    )
    assert rows(result) == [("sk_conta", 6, 3, 1, 2, "FAIL")]


def test_each_validation_check_detects_its_violation(spark):
    entry = {"data_lancamento": "01/01/2025", "tipo": "Entrada", "valor": "5"}
    fact_df = spark.sql(
        "VALUES (1L, DATE '2025-01-02', 5.00), (7L, NULL, 1.00) AS fact(sk_conta, data, valor)"
    )
    accounts_df = create_df(
        spark, "sk_conta bigint, conta string", [(1, "a"), (1, "b")]
    )
    invalid_star = Star({"dim_conta": accounts_df}, fact_df)
    report = validate_wide_star(ledger(spark, entry, entry), invalid_star, RUN_TIME)
    assert len(report["checks"]) == 6
    assert all(
        check == {"violations": 1, "status": "FAIL"}
        for check in report["checks"].values()
    )


def test_null_key_profiling_raises_on_empty_fact_table(spark):
    with pytest.raises(MissingInputError):
        star_checks.profile_null_keys(ledger(spark), [dims.TIME])


def test_time_key_check_fails_on_mismatched_dates(silver, star):
    entries_df = add_typed_columns(silver)
    time_dim_df = star.dimensions[dims.TIME.table]
    shifted_df = time_dim_df.selectExpr(dims.TIME.key, "data + INTERVAL 1 DAY AS data")
    shifted_star = replace(star, dimensions={dims.TIME.table: shifted_df})
    assert rows(star_checks.check_time_keys(entries_df, star), "status") == [("PASS",)]
    assert rows(star_checks.check_time_keys(entries_df, shifted_star), "status") == [
        ("FAIL",)
    ]


def test_validation_report_does_not_modify_stored_star(spark, awkward_dir, tmp_path):
    plans.extended_star_build(spark, awkward_dir, str(tmp_path))
    institutions_df = read_gold(spark, str(tmp_path)).tables["dim_instituicao"]
    before = set(tmp_path.rglob("*")), rows(institutions_df)
    report_df = queries.validation_report(spark, awkward_dir, str(tmp_path))
    assert rows(report_df.filter("metric = 'references'"), "status") == [("PASS",)]
    assert set(tmp_path.rglob("*")) == before[0]
    assert rows(read_gold(spark, str(tmp_path)).tables["dim_instituicao"]) == before[1]

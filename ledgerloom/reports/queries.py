"""Predefined report queries that run against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.model.dimensions import INSTITUTION, SUPPLIER
from ledgerloom.model.star import build_star
from ledgerloom.reports import (
    breakdowns,
    comparisons,
    estimates,
    star,
    statements,
    trends,
)
from ledgerloom.settings import AS_OF
from ledgerloom.sources.tables import read_entries, read_ledger, read_rules, read_table
from ledgerloom.storage.layers import replace_table
from ledgerloom.storage.scratch import new_scratch_path


def top_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten suppliers by total amount, using the fact table and supplier dimension."""
    return star.top_suppliers(
        build_star(read_ledger(spark, data_dir), AS_OF, [SUPPLIER])
    )


def entries_per_institution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries per institution, using the fact table and institution dimension."""
    ledger = read_ledger(spark, data_dir)
    return star.entries_per_institution(build_star(ledger, AS_OF, [INSTITUTION]))


def fact_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recent entries with their labels."""
    return star.preview_entries(read_entries(spark, data_dir))


def monthly_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inflow, outflow and net cash per month and category."""
    return statements.monthly_cash_flow(read_entries(spark, data_dir))


def statement_direct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the direct-method statement per institution and year, with subtotals by category."""
    return statements.statement_direct(read_entries(spark, data_dir))


def statement_indirect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the accrual result to net cash per institution and quarter (indirect method)."""
    adjustments = read_table(spark, data_dir, "accrual_adjustments")
    return statements.statement_indirect(read_entries(spark, data_dir), adjustments)


def by_cost_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cost center's cash flow and its share of the institution's outflow."""
    return breakdowns.by_cost_center(read_entries(spark, data_dir))


def cost_center_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up cash flow through a cost center hierarchy of any depth."""
    cost_centers = read_table(spark, data_dir, "cost_centers")
    return breakdowns.cost_center_rollup(read_entries(spark, data_dir), cost_centers)


def by_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, total and average amount per payment method and entry type."""
    return breakdowns.by_payment_method(read_entries(spark, data_dir))


def supplier_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each institution's top ten suppliers by outflow."""
    return breakdowns.supplier_spend(read_entries(spark, data_dir))


def dashboard_cube(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the dashboard table with a cash-flow cube by institution, month and method."""
    cube = breakdowns.dashboard_cube(read_entries(spark, data_dir))
    return replace_table(cube, target or new_scratch_path(spark, "dashboard"))


def compare_institutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare institutions by monthly cash flow, share of the network total and rank."""
    return comparisons.compare_institutions(read_entries(spark, data_dir))


def compare_institution_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly cash flow across churches, mission boards and other institutions."""
    entries = read_entries(spark, data_dir)
    return comparisons.compare_institution_types(entries, read_rules(spark, data_dir))


def cash_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each institution's monthly net, running balance, deltas and 3-month moving average."""
    return trends.cash_trend(read_entries(spark, data_dir))


def daily_account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's daily cash flow, running balance and drawdown."""
    return trends.daily_account_balances(read_entries(spark, data_dir))


def contributor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and inflow per contributor cohort."""
    return trends.contributor_retention(read_entries(spark, data_dir))


def approx_distinct_counterparties(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store sketches and estimate distinct contributors and suppliers per month, quarter and year."""
    sketches = estimates.monthly_counterparty_sketches(read_entries(spark, data_dir))
    stored_sketches = replace_table(
        sketches, target or new_scratch_path(spark, "monthly_sketches")
    )
    return estimates.distinct_counterparties(stored_sketches)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per category, for use as statistics and review thresholds."""
    return estimates.amount_quantiles(read_entries(spark, data_dir))

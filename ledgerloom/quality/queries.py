"""Predefined data quality checks that run on a directory of input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.model.wide import build_wide_star
from ledgerloom.operators.rules import RuleSet
from ledgerloom.plans import gold
from ledgerloom.quality import ledger_checks, star_checks
from ledgerloom.quality.validation import read_validation_report
from ledgerloom.settings import AS_OF
from ledgerloom.sources.tables import read_entries, read_ledger, read_table
from ledgerloom.storage.layers import resolve_current_folder
from ledgerloom.storage.scratch import new_scratch_path


def key_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fact table's null and default foreign keys before it is written."""
    return star_checks.profile_null_keys(read_ledger(spark, data_dir))


def check_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and unparseable values in the required columns, per institution."""
    return ledger_checks.check_completeness(read_ledger(spark, data_dir))


def check_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate entry IDs, duplicate entry numbers and exact duplicate rows."""
    return ledger_checks.check_uniqueness(read_ledger(spark, data_dir))


def check_export_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each export's entry dates are within the requested date range."""
    return ledger_checks.check_export_window(
        read_table(spark, data_dir, "snapshot_rows")
    )


def validation_report(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime = AS_OF,
) -> DataFrame:
    """Validate the wide star schema and report row counts, check results and amount statistics.

    An existing star schema at `target` is validated without being modified; only the report is
    written there. If none exists, one is built in the scratch directory.
    """
    target = target or new_scratch_path(spark, "validation")
    ledger = read_ledger(spark, data_dir)
    if gold.star_exists(spark, target):
        star = gold.read_gold(spark, target)
    else:
        # An empty rule set is enough: rules only fill descriptive attributes, which no check uses.
        wide_star = build_wide_star(ledger, RuleSet(), run_time)
        star = gold.write_star(
            wide_star, new_scratch_path(spark, "wide_gold"), run_time
        )
    report = gold.write_validation_report(
        ledger, star, resolve_current_folder(spark, target), run_time
    )
    return read_validation_report(spark, report)


def category_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items whose booked category differs from their category in the star schema."""
    return ledger_checks.find_category_conflicts(read_entries(spark, data_dir))


def entry_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each institution's entry numbers, which suggest deleted or dropped entries."""
    return ledger_checks.find_entry_number_gaps(read_ledger(spark, data_dir))


def profile_ledger_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the blanks, lengths and approximate distinct count of every string column."""
    return ledger_checks.profile_text_columns(read_ledger(spark, data_dir))

"""Built-in audit queries that read from a folder of input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.audit import outliers, payments, review, suppliers, transfers
from ledgerloom.operators.entries import add_typed_columns
from ledgerloom.settings import AS_OF
from ledgerloom.sources.tables import read_entries, read_ledger


def _read_filtered_entries(
    spark: SparkSession, data_dir: str, condition: str
) -> DataFrame:
    """Read typed entries, filtering at the scan so that only matching rows are parsed."""
    return add_typed_columns(read_ledger(spark, data_dir).filter(condition))


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate payments: same supplier, document and amount within a week."""
    return payments.find_duplicate_payments(
        _read_filtered_entries(spark, data_dir, payments.IS_BILL)
    )


def recurring_payments(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find payments of the same amount to a supplier in three or more consecutive months."""
    entries = _read_filtered_entries(spark, data_dir, payments.HAS_SUPPLIER)
    return payments.find_recurring_payments(entries, as_of.date())


def match_internal_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the sent and received sides of internal transfers, keeping unmatched entries."""
    return transfers.match_transfers(
        _read_filtered_entries(spark, data_dir, transfers.IS_TRANSFER)
    )


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entries whose amount is an outlier for their institution and item."""
    return outliers.find_amount_outliers(read_entries(spark, data_dir))


def review_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize entries that are unreviewed, changed after review or booked late, per bookkeeper."""
    return review.summarize_review_backlog(read_entries(spark, data_dir))


def similar_supplier_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of supplier names with an edit distance of 1, across all institutions."""
    return suppliers.find_similar_names(read_ledger(spark, data_dir))


def supplier_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ids that refer to the same supplier and total their outflow across institutions."""
    return suppliers.resolve_supplier_identities(
        _read_filtered_entries(spark, data_dir, "id_fornecedor <> ''")
    )

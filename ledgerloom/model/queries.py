"""Queries that build individual dimensions from a directory of input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.model import dimensions as dims
from ledgerloom.model import enrichment
from ledgerloom.model.members import Dimension, DimensionMembers, build_dimension
from ledgerloom.operators.cleansing import union_by_name
from ledgerloom.settings import AS_OF
from ledgerloom.sources.tables import read_ledger, read_rules, read_table


def _build_from_ledger(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    return build_dimension(read_ledger(spark, data_dir), dimension)


def dim_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the five dimensions that consist of only a key and a label into one table."""
    label_dims = (
        dims.INSTITUTION,
        dims.ENTRY_TYPE,
        dims.ACCOUNT,
        dims.COST_CENTER,
        dims.PAYMENT_METHOD,
    )
    members = DimensionMembers(read_ledger(spark, data_dir), label_dims)
    return union_by_name(
        members.table(d).selectExpr(
            f"'{d.table}' AS table_name", f"{d.key} AS sk", f"{d.name} AS member"
        )
        for d in label_dims
    )


def dim_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category dimension: one row per item code, with attributes from its first entry."""
    return _build_from_ledger(spark, data_dir, dims.CATEGORY)


def dim_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the supplier dimension: one row per exact name, with sequential, deterministic keys."""
    return _build_from_ledger(spark, data_dir, dims.SUPPLIER)


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension: one row per distinct entry timestamp, with calendar attributes."""
    return _build_from_ledger(spark, data_dir, dims.TIME)


def dim_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin dimension: payables, receivables, contribution plans and one-off entries."""
    origins = _build_from_ledger(spark, data_dir, dims.ORIGIN)
    return enrichment.enrich_origin(origins, read_rules(spark, data_dir))


def dim_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the contributor dimension with formatted tax numbers, keyed by id or else by name."""
    return _build_from_ledger(spark, data_dir, dims.PERSON)


def enrich_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the supplier dimension with the tax number and its type, keyed by id or else by name."""
    return _build_from_ledger(spark, data_dir, dims.REGISTERED_SUPPLIER)


def enrich_institution(
    spark: SparkSession, data_dir: str, run_time: datetime = AS_OF
) -> DataFrame:
    """Build the institution dimension with type, normalised name and registration timestamp."""
    institutions = _build_from_ledger(spark, data_dir, dims.INSTITUTION)
    return enrichment.enrich_institution(
        institutions, read_rules(spark, data_dir), run_time
    )


def enrich_entry_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the entry type dimension with sign and description."""
    return enrichment.enrich_entry_type(
        _build_from_ledger(spark, data_dir, dims.ENTRY_TYPE)
    )


def category_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three-level category hierarchy, classified as income, expense or projects."""
    return enrichment.category_hierarchy(
        _build_from_ledger(spark, data_dir, dims.CATEGORY)
    )


def enrich_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the account dimension with bank, type and number parsed from the label."""
    accounts = _build_from_ledger(spark, data_dir, dims.ACCOUNT)
    return enrichment.enrich_account(accounts, read_rules(spark, data_dir))


def enrich_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payment method dimension with category, electronic flag and display order."""
    methods = _build_from_ledger(spark, data_dir, dims.PAYMENT_METHOD)
    return enrichment.enrich_payment_method(methods, read_rules(spark, data_dir))


def enrich_cost_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registered cost centres with their type, hierarchy level, root id and in-use flag."""
    return enrichment.enrich_cost_center_register(
        read_table(spark, data_dir, "cost_centers"),
        read_ledger(spark, data_dir),
        read_rules(spark, data_dir),
    )

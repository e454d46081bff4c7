"""Schemas and readers for the input tables in a data folder, each stored as `<name>.parquet`."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.ledger import DETAIL_COLUMNS, LEDGER_COLUMNS
from ledgerloom.operators.entries import add_typed_columns
from ledgerloom.operators.rules import RuleSet
from ledgerloom.storage.layers import resolve_current_folder


def _string_columns_ddl(columns: Iterable[str]) -> str:
    return ", ".join(f"{column} string" for column in columns)


SCHEMAS = {
    "institutions": "source_id bigint, instituicao string, folder string",
    "export_files": (
        "file_id bigint, source_id bigint, file_name string, content_type string, "
        "created_at timestamp_ntz, updated_at timestamp_ntz, file_bytes binary"
    ),
    "bucket_objects": (
        "object_path string, size_bytes bigint, created_at timestamp_ntz, "
        "updated_at timestamp_ntz, content_type string"
    ),
    "ledger_entries": f"row_no bigint, instituicao string, {_string_columns_ddl(LEDGER_COLUMNS + DETAIL_COLUMNS)}",
    "snapshot_rows": (
        "instituicao string, exported_at timestamp_ntz, line_no bigint, "
        f"received_at timestamp_ntz, {_string_columns_ddl(LEDGER_COLUMNS)}"
    ),
    "cost_centers": (
        "cost_center_id bigint, parent_id bigint, instituicao string, centro_custo string"
    ),
    "accrual_adjustments": (
        "adjustment_id bigint, instituicao string, accrued_on date, adjustment_kind string, "
        "amount decimal(18,2)"
    ),
    "classification_rules": (
        "rule_id bigint, rule_set string, match_text string, class_name string, "
        "eh_eletronico boolean, ordem_exibicao int"
    ),
}

# Other downloads with the same schema: workbooks and archives, and CSV files from unreliable writers.
_SCHEMA_ALIASES = {"packed_files": "export_files", "suspect_files": "export_files"}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    folder = resolve_current_folder(spark, table_path(data_dir, name))
    return spark.read.schema(SCHEMAS[_SCHEMA_ALIASES.get(name, name)]).parquet(folder)


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the consolidated ledger with its values as unparsed strings."""
    return read_table(spark, data_dir, "ledger_entries")


def read_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ledger and parse its dates, amounts and signs."""
    return add_typed_columns(read_ledger(spark, data_dir))


def read_rules(spark: SparkSession, data_dir: str) -> RuleSet:
    """Read the classification rules."""
    return RuleSet(read_table(spark, data_dir, "classification_rules"))

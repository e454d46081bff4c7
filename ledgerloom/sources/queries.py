"""Predefined file and listing queries, each run against a folder of input tables."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.cleansing import union_by_name
from ledgerloom.settings import AS_OF
from ledgerloom.sources import damaged, exports, folders, inventory
from ledgerloom.sources.tables import read_table
from ledgerloom.storage.layers import replace_table
from ledgerloom.storage.scratch import new_scratch_path, stage

log = logging.getLogger(__name__)


def bronze_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the Bronze files in the configured folders, ranked newest first, with sizes and counts."""
    return inventory.build_file_inventory(
        read_table(spark, data_dir, "bucket_objects"),
        read_table(spark, data_dir, "institutions"),
    )


def bronze_selection_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the export the next run will read per folder, the previous two, and skipped folders."""
    return inventory.audit_export_selection(
        read_table(spark, data_dir, "bucket_objects"),
        read_table(spark, data_dir, "institutions"),
    )


def latest_file_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest downloaded export for each source, with its size and encoding."""
    latest = exports.latest_file_per_source(
        read_table(spark, data_dir, "export_files"),
        read_table(spark, data_dir, "institutions"),
    )
    return exports.detect_encoding(latest).selectExpr(
        "source_id",
        "instituicao",
        "file_id",
        "file_name",
        "CAST(length(file_bytes) AS BIGINT) AS size_bytes",
        "encoding",
    )


def source_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the storage folder and normalised name of each source."""
    return folders.source_partitions(read_table(spark, data_dir, "institutions"))


def label_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each Gold file's logical table and version timestamp from its name or storage metadata."""
    versions = inventory.label_versions(read_table(spark, data_dir, "bucket_objects"))
    return versions.select(
        "object_path", "folder", "table_name", "version_ts", "time_source"
    )


def latest_version_per_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest Gold file to load for each logical table in each folder."""
    listing = read_table(spark, data_dir, "bucket_objects")
    return inventory.with_load_order(inventory.get_latest_versions(listing))


def layer_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report freshness per layer and folder, flagging those whose latest data is over seven days old."""
    freshness = stage(
        inventory.check_freshness(read_table(spark, data_dir, "bucket_objects"), as_of)
    )
    if stale_count := freshness.filter("stale").count():
        log.warning("The newest data of %d folders is stale", stale_count)
    return freshness


def export_parse_audit(
    spark: SparkSession, data_dir: str, quarantine_path: str | None = None
) -> DataFrame:
    """Report each CSV export's encoding and its counts of complete, padded and dropped records.

    Dropped records are written to `quarantine_path` with their file ID and position.
    """
    audit, dropped = exports.audit_parsing(read_table(spark, data_dir, "export_files"))
    replace_table(dropped, quarantine_path or new_scratch_path(spark, "long_records"))
    return audit


def export_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each export's missing headers and header changes since the previous export."""
    return exports.detect_header_drift(read_table(spark, data_dir, "export_files"))


def read_damaged_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover entries from truncated downloads and exports with malformed quoting.

    `file_table` identifies the file's source table: `export_files` or `suspect_files`.
    """
    return union_by_name(
        damaged.salvage_entries(read_table(spark, data_dir, table)).selectExpr(
            f"'{table}' AS file_table", "*"
        )
        for table in ("export_files", "suspect_files")
    )

"""Inventory, latest-version and freshness queries over an object-store listing.

A listing has `object_path` (`<layer>/<folder>/<rest>`), `size_bytes`, `created_at`, `updated_at`
and `content_type`. It may be skewed, with one folder holding a large share of all objects.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.sql import exprs, literal
from ledgerloom.functions.times import (
    FILE_TIME,
    descending_time_key,
    whole_days_between,
)
from ledgerloom.operators.ordering import with_group_row_number
from ledgerloom.operators.selection import first_per_key

STALE_AFTER_DAYS = 7

_STORAGE_TIME_SOURCE = "IF(created_at IS NULL, 'updated', 'created')"

# Timestamp patterns in Gold file names, in order of precedence, each with its ISO-format replacement.
_FILENAME_TIMESTAMP_PATTERNS = (
    (r"(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d)", "$1-$2-$3 $4:$5:$6"),
    (r"(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)", "$1-$2-$3 $4:$5:$6"),
    (r"(\d{4})(\d\d)(\d\d)", "$1-$2-$3"),
)


def get_folder_objects(listing: DataFrame, layer: str | None = None) -> DataFrame:
    """Return objects under a `<layer>/<folder>/` prefix, adding `layer`, `folder` and `file_time`."""
    if layer is not None:
        listing = listing.filter(f"startswith(object_path, {literal(layer + '/')})")
    return listing.filter("object_path LIKE '%/%/%'").selectExpr(
        "*",
        "split_part(object_path, '/', 1) AS layer",
        "split_part(object_path, '/', 2) AS folder",
        f"{FILE_TIME} AS file_time",
    )


def get_bronze_exports(listing: DataFrame) -> DataFrame:
    """Return the Bronze objects eligible for ingestion: non-empty '.csv' files."""
    csv_files = listing.filter("size_bytes > 0 AND endswith(object_path, '.csv')")
    return get_folder_objects(csv_files, "bronze")


def build_file_inventory(listing: DataFrame, sources: DataFrame) -> DataFrame:
    """List the Bronze objects in each source folder, ranked newest first, with file counts."""
    objects = get_folder_objects(listing, "bronze").join(sources, "folder", "left_semi")
    metadata = objects.selectExpr(
        "object_path",
        "folder",
        "coalesce(size_bytes, 0) AS size_bytes",
        "coalesce(size_bytes, 0) / 1048576 AS size_mib",
        "file_time",
        f"{_STORAGE_TIME_SOURCE} AS time_source",
        "coalesce(nullif(content_type, ''), 'N/A') AS content_type",
    )
    order_by = [F.desc("file_time"), "object_path"]
    ranked = with_group_row_number(
        metadata, ["folder"], order_by, "recency", size="folder_files"
    )
    return ranked.withColumn("total_files", objects.selectExpr("count(*)").scalar())


def audit_export_selection(
    listing: DataFrame, sources: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the latest `top_n` exports per source folder, flagging the selected one.

    A folder with no exports gets one placeholder row.
    """
    exports = get_bronze_exports(listing)
    latest = exports.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY folder ORDER BY file_time DESC, object_path) AS recency",
    ).filter(f"recency <= {top_n}")
    counts = exports.groupBy("folder").agg(F.expr("count(*) AS csv_files"))
    folders = sources.select("folder").dropna().distinct()
    return (
        folders.join(counts, "folder", "left")
        .join(latest, "folder", "left")
        .selectExpr(
            "folder",
            "coalesce(recency, 0) AS recency",
            "object_path",
            "file_time",
            "size_bytes",
            "recency <=> 1 AS selected",
            "coalesce(csv_files, 0) AS csv_files",
            f"greatest(csv_files - {top_n}, 0) AS older_files",
        )
    )


def _parse_filename_timestamp(stem: str) -> str:
    candidates = []
    for pattern, replacement in _FILENAME_TIMESTAMP_PATTERNS:
        match_expr = f"regexp_extract({stem}, r'{pattern}', 0)"
        timestamp_expr = f"try_cast(regexp_replace({match_expr}, r'{pattern}', '{replacement}') AS TIMESTAMP_NTZ)"
        candidates.append(f"IF({match_expr} >= '0001', {timestamp_expr}, NULL)")
    return f"coalesce({', '.join(candidates)})"


def label_versions(listing: DataFrame) -> DataFrame:
    """Return the Gold Parquet objects with `table_name`, `version_ts` and `time_source`.

    The table name is the file stem without a leading timestamp or the '_rpa' marker. A valid
    timestamp anywhere in the stem takes precedence over the storage timestamps, which change
    whenever a file is copied.
    """
    gold = get_folder_objects(
        listing.filter("endswith(object_path, '.parquet')"), "gold"
    )
    parsed = gold.selectExpr(
        "*",
        r"regexp_replace(substring_index(object_path, '/', -1), r'\.parquet\z', '') AS stem",
    ).selectExpr("*", f"{_parse_filename_timestamp('stem')} AS name_time")
    stripped_stem = r"regexp_replace(stem, r'\A\d{8}[\d_]{0,7}_?', '')"
    return parsed.selectExpr(
        "* EXCEPT (stem, name_time)",
        f"coalesce(nullif(btrim(replace({stripped_stem}, '_rpa', ''), '_'), ''), stem) AS table_name",
        "coalesce(name_time, file_time) AS version_ts",
        f"IF(name_time IS NULL, {_STORAGE_TIME_SOURCE}, 'name') AS time_source",
    )


def get_latest_versions(listing: DataFrame) -> DataFrame:
    """Return each Gold table's latest non-empty version, with the count and size of older versions."""
    versions = label_versions(listing.filter("size_bytes > 0")).select(
        "folder", "table_name", "object_path", "version_ts", "time_source", "size_bytes"
    )
    latest = first_per_key(
        versions,
        ["folder", "table_name"],
        [descending_time_key("version_ts"), "object_path"],
        ["count(*) - 1 AS older_versions", "sum(size_bytes) AS all_bytes"],
    )
    return latest.selectExpr(
        *versions.columns, "older_versions", "all_bytes - size_bytes AS older_bytes"
    )


def with_load_order(versions: DataFrame) -> DataFrame:
    """Add `load_order`, which ranks the versions in each folder newest first."""
    order_by = [F.desc("version_ts"), "object_path"]
    return with_group_row_number(
        versions, ["folder"], order_by, "load_order", size="tables"
    ).drop("tables")


def check_freshness(
    listing: DataFrame, as_of: datetime, max_days: int = STALE_AFTER_DAYS
) -> DataFrame:
    """Return the age in whole days of each folder's latest data file, and whether it is stale."""
    data_files = listing.filter(
        "size_bytes > 0 AND (endswith(object_path, '.csv') OR endswith(object_path, '.parquet'))"
    )
    newest_path = (
        f"min_by(object_path, struct({descending_time_key('file_time')}, object_path))"
    )
    folder_stats = (
        get_folder_objects(data_files)
        .groupBy("layer", "folder")
        .agg(
            *exprs(
                "count(*) AS files",
                f"{newest_path} AS newest_path",
                "max(file_time) AS newest_time",
            )
        )
    )
    age = whole_days_between("newest_time", literal(as_of))
    return folder_stats.selectExpr(
        "*", f"{age} AS age_days", f"{age} > {max_days} AS stale"
    )

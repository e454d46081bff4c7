"""Bronze: an append-only archive of the raw downloaded files and their provenance.

The archive is a table clustered by folder rather than one object per file, which avoids the small
files problem with millions of exports. A separate metadata-only listing records each file's
ingestion batch (`landing`), so that readers can skip batches they don't need.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.sql import exprs, literal
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.selection import first_per_key
from ledgerloom.session import run_concurrently
from ledgerloom.sources.exports import FILE_COLUMNS, IS_UNFINISHED, with_file_bytes
from ledgerloom.sources.folders import source_partitions
from ledgerloom.storage.scratch import stage
from ledgerloom.storage.versions import Version

UPLOADER = "ledgerloom"

# Directories for all ingested files, the current file at each path, and the latest batch report.
_ARCHIVE_DIR = "archive"
_PATHS_DIR = "paths"
_REPORT_DIR = "report"


def land_bronze(
    downloads_df: DataFrame, sources: DataFrame, path: str, run_time: datetime
) -> DataFrame:
    """Ingest completed downloads from known sources and return file counts per institution.

    The latest upload is kept for each Bronze path. Files already in the archive are skipped.
    Files with null content are counted as failed and do not abort the batch.
    """
    store = Version(downloads_df.sparkSession, path)
    batch_id = store.number + 1
    candidates_df = stage(_get_landing_candidates(downloads_df, sources))
    completed_df = candidates_df.filter("NOT unfinished AND NOT failed").selectExpr(
        "* EXCEPT (unfinished, failed)", f"{batch_id} AS landing"
    )
    uploads_df = store.together_with(_PATHS_DIR, completed_df)
    latest_df = first_per_key(uploads_df, ["bronze_path"], ["~file_id", "landing"])
    current_df = store.replace(_PATHS_DIR, latest_df)

    contents_df = downloads_df.select("file_id", "file_bytes")
    new_files_df = with_file_bytes(
        current_df.filter(f"landing = {batch_id}"), contents_df
    ).selectExpr(
        "*",
        "'bronze' AS camada",
        f"{literal(run_time)} AS data_upload",
        f"{literal(UPLOADER)} AS origem",
    )
    clustered_df = new_files_df.hint("rebalance", "folder").sortWithinPartitions(
        "folder", "file_name"
    )
    status_df = candidates_df.join(
        current_df.selectExpr("file_id", "true AS landed"), "file_id", "left"
    )
    report_df = status_df.groupBy("instituicao").agg(
        *exprs(
            "count(*) AS offered_files",
            "count(landed) AS landed_files",
            "count_if(unfinished) AS unfinished_files",
            "count_if(failed) AS failed_files",
        )
    )
    write_tasks = {
        _ARCHIVE_DIR: lambda: store.append(_ARCHIVE_DIR, clustered_df),
        _REPORT_DIR: lambda: store.replace(_REPORT_DIR, report_df),
    }
    results = run_concurrently(store.spark, write_tasks)
    store.commit()
    return results[_REPORT_DIR]


def _get_landing_candidates(downloads_df: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the target path and status flags of each download from a known source, without content."""
    metadata_df = downloads_df.selectExpr(
        *FILE_COLUMNS,
        "content_type",
        "bigint(length(file_bytes)) AS size_bytes",
        f"{IS_UNFINISHED} AS unfinished",
        "file_bytes IS NULL AS failed",
    )
    return lookup_join(
        metadata_df,
        source_partitions(sources),
        ["source_id"],
        spread_by="file_id",
        how="inner",
    ).selectExpr(
        "concat('bronze/', folder, '/', file_name) AS bronze_path",
        "folder",
        "instituicao",
        *metadata_df.columns,
    )


def list_bronze(spark: SparkSession, path: str) -> DataFrame:
    """List the current Bronze files, one per `bronze_path`, with ids, timestamps and sizes."""
    return Version(spark, path).read(_PATHS_DIR)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read all ingested files and their content, including superseded versions."""
    return Version(spark, path).read(_ARCHIVE_DIR)


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    """Read the files listed by `list_bronze` with their provenance and content."""
    return read_archive(spark, path).join(
        list_bronze(spark, path), "file_id", "left_semi"
    )


def read_landing_report(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest batch's offered, landed, unfinished and failed file counts per institution."""
    return Version(spark, path).read(_REPORT_DIR)

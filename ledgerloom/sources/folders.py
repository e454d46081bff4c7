"""Build job input tables from folders on any file system that Spark supports."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.labels import resolve_folder_name, normalized_name
from ledgerloom.session import create_summary_df
from ledgerloom.sources.tables import SCHEMAS
from ledgerloom.storage import files


def source_partitions(sources: DataFrame) -> DataFrame:
    """Return each source with its storage `folder` and normalised name."""
    return sources.selectExpr(
        "source_id",
        "instituicao",
        f"{resolve_folder_name('instituicao', 'folder')} AS folder",
        f"{normalized_name('instituicao')} AS nome_instituicao_normalizado",
    )


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """Return a recursive object-store listing of `root` without opening any files.

    Spark's listing has no creation times, and omits empty files and names that start with '_'.
    """
    prefix = files.qualify_path(spark, root).rstrip("/") + "/"
    return spark.read.load(root, "binaryFile", recursiveFileLookup="true").selectExpr(
        f"substring(path, {len(prefix) + 1}) AS object_path",
        "length AS size_bytes",
        "CAST(NULL AS TIMESTAMP_NTZ) AS created_at",
        "TIMESTAMP_NTZ '1970-01-01 00:00:00' "
        "+ INTERVAL '0.001' SECOND * unix_millis(modificationTime) AS updated_at",
        "string(NULL) AS content_type",
    )


def list_gold_tables(spark: SparkSession, folder: str) -> list[files.FolderEntry]:
    """List the Parquet tables in a Gold folder, skipping table folders with no `_SUCCESS` marker."""
    return [
        entry
        for entry in files.list_folder(spark, folder)
        if entry.name.endswith(".parquet")
        and (
            not entry.is_folder
            or files.exists(spark, f"{folder}/{entry.name}/_SUCCESS")
        )
    ]


def list_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Return a listing of a Gold folder, treating each table and its part files as one object."""
    objects = (
        {
            "object_path": f"gold/tables/{entry.name}",
            "size_bytes": files.get_size_bytes(spark, f"{folder}/{entry.name}"),
            "updated_at": entry.modified_at,
        }
        for entry in list_gold_tables(spark, folder)
    )
    return create_summary_df(spark, objects, SCHEMAS["bucket_objects"])

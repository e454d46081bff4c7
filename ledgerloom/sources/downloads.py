"""List and read the sources' download folders on the executors.

Spark's built-in readers list files on one machine and skip empty files and names that start with
'_' or '.', so they can miss downloads. Tasks use PyArrow file systems instead, which support
mounted folders, HDFS, S3, Google Cloud Storage and Azure.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, StructField, StructType

from ledgerloom.shipping import ship_library
from ledgerloom.sources.folders import source_partitions
from ledgerloom.storage import files
from ledgerloom.storage.scratch import stage

_LISTING_SCHEMA = pa.schema(
    {
        "source_id": pa.int64(),
        "folder": pa.string(),
        "file_name": pa.string(),
        "size_bytes": pa.int64(),
        "modified_ms": pa.int64(),
    }
)


def list_downloads(root: str, sources: DataFrame) -> DataFrame:
    """List all files in the source folders under `root`, with `folder` and size; none is opened.

    A folder shared by several sources is assigned to the lowest `source_id`. Missing folders are
    treated as empty.
    """
    location = _arrow_location(sources.sparkSession, root)

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = _open(location)
        for source in (row for batch in batches for row in batch.to_pylist()):
            folder = f"{base_path}/{source['folder']}"
            selector = fs.FileSelector(folder, allow_not_found=True, recursive=True)
            file_rows = [
                {
                    **source,
                    "file_name": file_info.path[len(folder) + 1 :],
                    "size_bytes": file_info.size,
                    "modified_ms": file_info.mtime_ns // 10**6,
                }
                for file_info in file_system.get_file_info(selector)
                if file_info.is_file
            ]
            yield pa.RecordBatch.from_pylist(file_rows, _LISTING_SCHEMA)

    source_folders = source_partitions(sources).groupBy("folder").min("source_id")
    listed = _repartition_fixed(
        source_folders.toDF("folder", "source_id"), "folder"
    ).mapInArrow(
        list_folders,
        "source_id bigint, folder string, file_name string, size_bytes bigint, modified_ms bigint",
    )
    return listed.selectExpr(
        # IDs must be deterministic, differ between paths, and increase when a file grows or is
        # re-uploaded. Adding the modification time and size to a path hash satisfies all three.
        "shiftrightunsigned(xxhash64(folder, file_name), 2) + shiftleft(modified_ms, 18) "
        "+ bigint(4096 * log2(size_bytes + 1)) AS file_id",
        "* EXCEPT (modified_ms)",
        "string(NULL) AS content_type",
        "CAST(NULL AS TIMESTAMP_NTZ) AS created_at",
        "TIMESTAMP_NTZ '1970-01-01 00:00:00' + INTERVAL '0.001' SECOND * modified_ms AS updated_at",
    )


def fetch_downloads(root: str, listed: DataFrame) -> DataFrame:
    """Read each listed file of up to 2 GB into a `file_bytes` column.

    The column is null if the file can't be read or its size has changed since it was listed.
    """
    location = _arrow_location(listed.sparkSession, root)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = _open(location)
        for batch in batches:
            file_metadata = batch.select(["folder", "file_name", "size_bytes"])
            for row_index, file in enumerate(file_metadata.to_pylist()):
                path = f"{base_path}/{file['folder']}/{file['file_name']}"
                content = pa.array(
                    [_read(file_system, path, file["size_bytes"])], pa.binary()
                )
                yield batch.slice(row_index, 1).append_column("file_bytes", content)

    schema = StructType(
        [*listed.schema.fields, StructField("file_bytes", BinaryType())]
    )
    return _repartition_fixed(listed, "folder", "file_name").mapInArrow(
        read_files, schema
    )


def read_downloads(root: str, sources: DataFrame) -> DataFrame:
    """Read all files from `list_downloads` and stage them, so later scans see the same data."""
    return stage(fetch_downloads(root, list_downloads(root, sources)))


def _repartition_fixed(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to a fixed count so AQE won't coalesce partitions of small but expensive rows."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _arrow_location(spark: SparkSession, root: str) -> str:
    ship_library(spark)
    return (
        re.sub("^s3a:", "s3:", files.qualify_path(spark, root))
        .removeprefix("file:")
        .rstrip("/")
    )


def _open(location: str) -> tuple[fs.FileSystem, str]:
    if location.startswith("/"):
        return fs.LocalFileSystem(), location
    return fs.FileSystem.from_uri(location)


def _read(file_system: fs.FileSystem, path: str, expected_size: int) -> bytes | None:
    if expected_size >= 2**31 - 1:
        return None
    try:
        with file_system.open_input_stream(path, compression=None) as stream:
            content = stream.read(expected_size + 1)
    except OSError:
        return None
    return content if len(content) == expected_size else None

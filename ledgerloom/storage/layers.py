"""Atomic overwrites of tables and groups of tables.

Each run writes a new generation (a plain Parquet folder under the path) and commits it last.
A failed run therefore leaves the previous generation readable and never exposes partial output.
"""

from collections.abc import Container, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerloom.errors import ConfigurationError, MissingInputError
from ledgerloom.storage import files
from ledgerloom.storage.versions import Version

# Parquet readers skip names that start with an underscore.
TABLE_METADATA_FILE = "_table.json"
_SCHEMA_FILE = "_schema.json"
_GENERATIONS_DIR = "_generations"


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Fail fast if any required columns are missing, listing all of them in the error."""
    available = set(df.columns)
    missing = [column for column in columns if column not in available]
    if missing:
        raise MissingInputError(f"{table_name} lacks the columns {', '.join(missing)}")


@contextmanager
def new_generation(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a new folder and commit it as the current generation if the block succeeds."""
    version = Version(spark, path)
    folder = version.new_folder(_GENERATIONS_DIR)
    yield folder
    version.adopt(_GENERATIONS_DIR, [folder])
    version.commit()


def resolve_current_folder(spark: SparkSession, path: str) -> str:
    """Return the latest committed generation's folder, or `path` itself if there is none."""
    version = Version(spark, path)
    return version.folders(_GENERATIONS_DIR)[0] if _GENERATIONS_DIR in version else path


def read_layer(
    spark: SparkSession, path: str, required_columns: Iterable[str] = ()
) -> DataFrame:
    """Read a stored table, raising `MissingInputError` if it or a required column is missing."""
    folder = resolve_current_folder(spark, path)
    reader = spark.read
    write_attempted = files.exists(spark, f"{folder}/{_GENERATIONS_DIR}")
    if not files.exists(spark, f"{folder}/_SUCCESS" if write_attempted else folder):
        raise MissingInputError(
            f"There is no table at {path}; run the stage that writes it first"
        )
    if files.exists(spark, f"{folder}/{_SCHEMA_FILE}"):
        reader = reader.schema(
            StructType.fromJson(files.read_json(spark, f"{folder}/{_SCHEMA_FILE}"))
        )
    df = reader.parquet(folder)
    require_columns(df, required_columns, path)
    return df


def write_table(df: DataFrame, folder: str, hidden: Container[str] = ()) -> DataFrame:
    """Write a table to a new folder, storing its schema so readers can skip schema inference.

    `hidden` columns are only used for data skipping: they are written to the files but omitted
    from the stored schema.
    """
    df.write.parquet(folder)
    schema = StructType([field for field in df.schema if field.name not in hidden])
    files.write_json(df.sparkSession, f"{folder}/{_SCHEMA_FILE}", schema.jsonValue())
    return df.sparkSession.read.schema(schema).parquet(folder)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table that `read_layer` reads at `path` and return the stored result.

    Paths that contain anything other than table files are rejected to guard against typos.
    """
    names = (entry.name for entry in files.list_folder(df.sparkSession, path))
    if not all(name.startswith(("part-", "_")) for name in names):
        raise ConfigurationError(f"{path} holds something other than a table")
    with new_generation(df.sparkSession, path) as folder:
        return write_table(df, folder)


def write_table_metadata(
    df: DataFrame,
    folder: str,
    run_time: datetime,
    row_count: int,
    **extra_metadata: Any,
) -> None:
    """Write the run time, row count and column count alongside a table's data."""
    metadata = {
        "data_processamento": run_time.isoformat(),
        "num_linhas": row_count,
        "num_colunas": len(df.columns),
        **extra_metadata,
    }
    files.write_json(df.sparkSession, f"{folder}/{TABLE_METADATA_FILE}", metadata)


def read_table_metadata(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Return the metadata stored by `write_table_metadata`, or None if there is none."""
    metadata_path = f"{resolve_current_folder(spark, path)}/{TABLE_METADATA_FILE}"
    return (
        files.read_json(spark, metadata_path)
        if files.exists(spark, metadata_path)
        else None
    )


def get_write_time(spark: SparkSession, path: str) -> datetime:
    """Return a table's recorded run time, or its modification time if it has no metadata."""
    if metadata := read_table_metadata(spark, path):
        return datetime.fromisoformat(metadata["data_processamento"])
    return files.modified_at(spark, path)

"""Intermediate tables in the shared folder that the cluster names in `spark.checkpoint.dir`.

A written table cuts a long lineage, outlives any executor, and tells the optimiser its true size.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.errors import ConfigurationError
from ledgerloom.settings import PARQUET_EXPANSION
from ledgerloom.storage import files

CHECKPOINT_DIR = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ConfigurationError(
            f"Set {CHECKPOINT_DIR} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="ledgerloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    parent = _scope_folder.get() or f"{get_shared_folder(spark)}/ledgerloom"
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store the block's scratch tables in a new folder that is deleted on exit.

    DataFrames backed by those tables are invalid afterwards, so write results inside the block.
    """
    folder = new_scratch_path(spark, "scope")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        fs, hadoop_path = files.get_fs_and_path(spark, folder)
        fs.delete(hadoop_path, True)


def estimate_memory_size(spark: SparkSession, path: str) -> int:
    """Estimate the in-memory size in bytes of the Parquet table at `path`."""
    return files.get_size_bytes(spark, path) * PARQUET_EXPANSION


def _write(df: DataFrame) -> tuple[DataFrame, str]:
    path = new_scratch_path(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def stage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in scratch storage and return the stored result."""
    return _write(df)[0]


def stage_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Stage a DataFrame and return it with its estimated in-memory size in bytes."""
    staged, path = _write(df)
    return staged, estimate_memory_size(df.sparkSession, path)

"""Versioned tables on plain Parquet that support repeated overwrites and merges.

Parquet can't be rewritten while it is being read, and a job may fail mid-write. Changes are
therefore written to new folders, followed by a small commit file that lists each table's folders.
Readers see the previous version until that commit. Existing files are never modified or deleted.
"""

import re
import uuid
from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.errors import ConcurrentUpdateError, MissingInputError
from ledgerloom.storage import files

# Appended folders below this size are compacted once there are more than MAX_SMALL_FOLDERS.
SMALL_FOLDER_BYTES = 2**30
MAX_SMALL_FOLDERS = 8

_DATA_FOLDER = re.compile(r"\d{8}-[0-9a-f]{32}")
_BUCKET = "bucket"


class Version:
    """The latest committed state of the tables under `root`, plus any pending changes.

    `notes` holds a small amount of JSON metadata that is committed together with the tables.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.number = self._newest_number()
        commit = (
            files.read_json(spark, self._commit_path(self.number))
            if self.number
            else {}
        )
        self.batch_id: int | None = commit.get("batch_id")
        self.notes: dict[str, Any] = commit.get("notes", {})
        self._tables: dict[str, dict[str, Any]] = commit.get("tables", {})

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    @property
    def names(self) -> list[str]:
        """The names of all tables."""
        return list(self._tables)

    def folders(self, name: str) -> list[str]:
        """Return the Parquet folders that make up a table."""
        if name not in self:
            raise MissingInputError(
                f"No table {name} has been stored under {self.root}"
            )
        return [f"{self.root}/{folder}" for folder in self._tables[name]["folders"]]

    def read(self, name: str) -> DataFrame:
        """Read a table, including pending changes."""
        return self._read(name, self.folders(name))

    def get(self, name: str) -> DataFrame | None:
        """Read a table, or return None if it doesn't exist yet."""
        return self.read(name) if name in self else None

    def together_with(self, name: str, df: DataFrame) -> DataFrame:
        """Union `df` with the table's existing rows, if any, keeping only the columns of `df`."""
        return (
            df.unionByName(self.read(name).select(df.columns)) if name in self else df
        )

    def new_folder(self, name: str) -> str:
        """Return a unique path for the caller to write to and then register with `adopt`."""
        return f"{self.root}/{name}/{self.number + 1:08d}-{uuid.uuid4().hex}"

    def adopt(
        self, name: str, folders: Iterable[str], schema: StructType | None = None
    ) -> None:
        """Register existing folders as a table's contents, pending commit."""
        relative_paths = [folder.removeprefix(f"{self.root}/") for folder in folders]
        self._tables[name] = {
            "schema": schema and schema.jsonValue(),
            "folders": relative_paths,
        }

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a table's contents, pending commit, and return the stored result."""
        self.adopt(name, [self._write(name, df)], df.schema)
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append to a table, pending commit, and return only the newly stored rows.

        Small folders are compacted, so the folder count grows with table size rather than with
        the number of appends.
        """
        folders = self.folders(name) if name in self else []
        num_large = self._tables.get(name, {}).get("settled", 0)
        appended_folder = self._write(name, df)
        large_folders = folders[:num_large]
        small_folders = []
        for folder in [*folders[num_large:], appended_folder]:
            is_small = files.get_size_bytes(self.spark, folder) < SMALL_FOLDER_BYTES
            (small_folders if is_small else large_folders).append(folder)
        if len(small_folders) > MAX_SMALL_FOLDERS:
            to_compact = self.spark.read.schema(df.schema).parquet(*small_folders)
            small_folders = [self._write(name, to_compact)]
        self.adopt(name, large_folders + small_folders, df.schema)
        self._tables[name]["settled"] = len(large_folders)
        return self._read(name, [appended_folder])

    def merge_buckets(
        self,
        name: str,
        df: DataFrame,
        key: str,
        num_buckets: int,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Merge `df` into a table bucketed by `key` using `merge_fn`, pending commit.

        Only buckets that receive new rows are read and rewritten. The number of buckets is fixed
        by the table's first write.
        """
        num_buckets = self.notes.setdefault(f"{name}_buckets", num_buckets)
        bucket_id = F.pmod(F.hash(key), F.lit(num_buckets))
        affected_buckets = {
            f"{_BUCKET}={n}" for (n,) in df.select(bucket_id).distinct().collect()
        }
        folders = self.folders(name) if name in self else []
        stale_folders = {
            folder
            for folder in folders
            if folder.rpartition("/")[2] in affected_buckets
        }

        existing = self.spark.read.schema(df.schema).parquet(*stale_folders)
        merged = merge_fn(df.unionByName(existing))
        output_path = self.new_folder(name)
        bucketed = merged.withColumn(_BUCKET, bucket_id).hint("rebalance", _BUCKET)
        bucketed.write.parquet(output_path, partitionBy=_BUCKET)
        entries = files.list_folder(self.spark, output_path)
        new_folders = (
            f"{output_path}/{entry.name}" for entry in entries if entry.is_folder
        )
        self.adopt(
            name, sorted({*folders, *new_folders} - stale_folders), merged.schema
        )

    def drop(self, name: str) -> None:
        """Drop a table from the next version, retaining its folders for readers of older ones."""
        del self._tables[name]

    def commit(self, batch_id: int | None = None) -> None:
        """Atomically commit all pending changes, recording the micro-batch ID if given."""
        if batch_id is not None:
            self.batch_id = batch_id
        temp_path = f"{self.root}/_commits/draft-{uuid.uuid4().hex}.json"
        commit = {
            "batch_id": self.batch_id,
            "notes": self.notes,
            "tables": self._tables,
        }
        files.write_json(self.spark, temp_path, commit)
        if not files.rename_if_absent(
            self.spark, temp_path, self._commit_path(self.number + 1)
        ):
            raise ConcurrentUpdateError(
                f"{self.root} was changed by another run; run again"
            )
        self.number += 1

    def superseded_folders(self) -> list[str]:
        """List the data folders used only by older versions, for a retention job to expire."""
        in_use = {
            tuple(folder.split("/")[:2])
            for table in self._tables.values()
            for folder in table["folders"]
        }
        return [
            f"{self.root}/{table.name}/{entry.name}"
            for table in files.list_folder(self.spark, self.root)
            for entry in files.list_folder(self.spark, f"{self.root}/{table.name}")
            if _DATA_FOLDER.fullmatch(entry.name)
            and (table.name, entry.name) not in in_use
            and int(entry.name.partition("-")[0]) <= self.number
        ]

    def _read(self, name: str, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(self._tables[name]["schema"])
        return self.spark.read.schema(schema).parquet(*folders)

    def _write(self, name: str, df: DataFrame) -> str:
        folder = self.new_folder(name)
        df.write.parquet(folder)
        return folder

    def _commit_path(self, number: int) -> str:
        return f"{self.root}/_commits/{number:08d}.json"

    def _newest_number(self) -> int:
        """Find the latest commit number by exponential search, avoiding a directory listing.

        This relies on commits being numbered without gaps.
        """
        number, step = 0, 1
        while step:
            if files.exists(self.spark, self._commit_path(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        return number

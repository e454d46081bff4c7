"""Warehouse tables in a Spark catalog namespace, with descriptions and five primitive types.

New data is first written to new folders. A single commit records them all before the catalog is
updated to point at them, so a failed load leaves every table unchanged.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from ledgerloom.errors import LoadRefusedError
from ledgerloom.functions.sql import identifier, literal
from ledgerloom.session import observe_row_count
from ledgerloom.storage import files
from ledgerloom.storage.scratch import new_scratch_path
from ledgerloom.storage.versions import Version


class WriteMode(StrEnum):
    """How a load handles existing rows in the target table."""

    APPEND = "append"
    TRUNCATE = "truncate"
    IF_EMPTY = "if_empty"


class CreateMode(StrEnum):
    """How a load handles a missing target table."""

    IF_NEEDED = "if_needed"
    NEVER = "never"


def _conform_type_expr(field: StructField) -> str:
    name = identifier(field.name)
    match field.dataType:
        case BooleanType() | TimestampType() | TimestampNTZType():
            return name
        case IntegralType():
            return f"CAST({name} AS BIGINT) AS {name}"
        case FloatType() | DoubleType():
            return f"CAST({name} AS DOUBLE) AS {name}"
        case DateType():
            return f"CAST({name} AS TIMESTAMP_NTZ) AS {name}"
        case ArrayType() | MapType() | StructType():
            return f"to_json({name}) AS {name}"
        case _:
            return f"CAST({name} AS STRING) AS {name}"


def conform_types(df: DataFrame) -> DataFrame:
    """Cast every column to bigint, double, boolean, timestamp or string.

    Dates become midnight timestamps, nested values become JSON, and decimals become strings to
    preserve precision.
    """
    return df.selectExpr(*map(_conform_type_expr, df.schema.fields))


@dataclass(frozen=True)
class PreparedLoad:
    """A validated batch that is not yet visible to readers.

    `folder` and `rows` are the staged data's location and row count. Both are None for an append.
    """

    table: str
    batch: DataFrame
    description: str | None
    folder: str | None = None
    rows: int | None = None


class Warehouse:
    """A namespace in the session's catalog, created if it doesn't exist."""

    def __init__(
        self, spark: SparkSession, namespace: str, location: str | None = None
    ) -> None:
        self.spark = spark
        self.namespace = namespace
        self._publishing = Lock()
        self._open(location)

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch folder."""
        return cls(
            spark, f"ledger_{uuid.uuid4().hex}", new_scratch_path(spark, "warehouse")
        )

    def has(self, table: str) -> bool:
        """Return whether the table exists."""
        return self.spark.catalog.tableExists(self._qualified(table))

    def read(self, table: str) -> DataFrame:
        """Read the table's current rows."""
        return self.spark.table(self._qualified(table))

    def description(self, table: str) -> str | None:
        """Return the table's description from the catalog."""
        return self.spark.catalog.getTable(self._qualified(table)).description

    def load(
        self,
        batch: DataFrame,
        table: str,
        write_mode: WriteMode | str = WriteMode.APPEND,
        create: CreateMode | str = CreateMode.IF_NEEDED,
        description: str | None = None,
    ) -> int:
        """Load a batch and return the table's resulting row count.

        Columns are matched by name. New columns are added as nullable and missing ones are filled
        with nulls, but type changes are rejected. All validation runs before the first write, so
        a load that raises `LoadRefusedError` has changed nothing.
        """
        return self.publish(
            [self.prepare(batch, table, write_mode, create, description)]
        )[0]

    def prepare(
        self,
        batch: DataFrame,
        table: str,
        write_mode: WriteMode | str = WriteMode.APPEND,
        create: CreateMode | str = CreateMode.IF_NEEDED,
        description: str | None = None,
    ) -> PreparedLoad:
        """Validate a batch and prepare it for `publish` without making it visible to readers."""
        write_mode = WriteMode(write_mode)
        create = CreateMode(create)
        if self.has(table):
            if write_mode is WriteMode.IF_EMPTY and not self.read(table).isEmpty():
                raise LoadRefusedError(f"{self._qualified(table)} already holds rows")
            batch = self._fit_columns(batch, table)
            if write_mode is WriteMode.APPEND:
                return PreparedLoad(table, batch, description)
        elif create is CreateMode.NEVER:
            raise LoadRefusedError(
                f"{self._qualified(table)} is absent and may not be created"
            )
        folder = Version(self.spark, self.location).new_folder(table.lower())
        observed, get_row_count = observe_row_count(batch)
        observed.write.parquet(folder)
        return PreparedLoad(table, batch, description, folder, get_row_count())

    def publish(self, loads: Sequence[PreparedLoad]) -> list[int]:
        """Commit all staged data, then run the appends, and return each table's row count."""
        with self._publishing:
            version = Version(self.spark, self.location)
            for load in loads:
                if load.folder:
                    version.adopt(load.table.lower(), [load.folder])
            version.commit()
        for load in loads:
            self._update_catalog(load)
        return [load.rows if load.folder else self._append(load) for load in loads]

    def _open(self, location: str | None) -> None:
        """Create the namespace if it doesn't exist and sync it with the latest commit.

        Without a metastore, table definitions are lost when the session ends, but the files remain.
        """
        catalog = self.spark.catalog
        namespace = identifier(self.namespace)
        is_new = not catalog.databaseExists(namespace)
        if is_new:
            folder = location and files.qualify_path(self.spark, location)
            location_clause = f" LOCATION {literal(folder)}" if folder else ""
            self.spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {namespace}{location_clause}"
            )
        self.location = catalog.getDatabase(namespace).locationUri
        version = Version(self.spark, self.location)
        for table in version.names:
            (folder,) = version.folders(table)
            if is_new:
                catalog.createTable(
                    self._qualified(table), folder, "parquet", mergeSchema="true"
                )
            elif self.has(table):
                self._alter(table, f"SET LOCATION {literal(folder)}")

    def _fit_columns(self, batch: DataFrame, table: str) -> DataFrame:
        """Align the batch with the table's schema, placing any new columns last."""
        table_dtypes = self.read(table).dtypes
        batch_dtypes = {name.lower(): dtype for name, dtype in batch.dtypes}
        mismatched = [
            name
            for name, dtype in table_dtypes
            if batch_dtypes.get(name.lower(), dtype) != dtype
        ]
        if mismatched:
            column_list = ", ".join(mismatched)
            raise LoadRefusedError(
                f"{self._qualified(table)} has another type for {column_list}"
            )
        select_exprs = (
            f"{identifier(name) if name.lower() in batch_dtypes else f'CAST(NULL AS {dtype})'} "
            f"AS {identifier(name)}"
            for name, dtype in table_dtypes + self._new_columns(batch, table)
        )
        return batch.selectExpr(*select_exprs)

    def _new_columns(self, batch: DataFrame, table: str) -> list[tuple[str, str]]:
        existing = {name.lower() for name in self.read(table).columns}
        return [
            (name, dtype)
            for name, dtype in batch.dtypes
            if name.lower() not in existing
        ]

    def _update_catalog(self, load: PreparedLoad) -> None:
        def to_ddl(columns: list[tuple[str, str]]) -> str:
            return ", ".join(f"{identifier(name)} {dtype}" for name, dtype in columns)

        target = self._qualified(load.table)
        if not self.has(load.table):
            columns = to_ddl(load.batch.dtypes)
            folder = literal(load.folder)
            self.spark.sql(
                f"CREATE TABLE {target} ({columns}) USING parquet LOCATION {folder}"
            )
        else:
            if new_columns := self._new_columns(load.batch, load.table):
                self._alter(load.table, f"ADD COLUMNS ({to_ddl(new_columns)})")
            if load.folder:
                self._alter(load.table, f"SET LOCATION {literal(load.folder)}")
        if load.description:
            self.spark.sql(f"COMMENT ON TABLE {target} IS {literal(load.description)}")

    def _append(self, load: PreparedLoad) -> int:
        load.batch.write.insertInto(self._qualified(load.table))
        return self.read(load.table).count()

    def _alter(self, table: str, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self._qualified(table)} {clause}")

    def _qualified(self, table: str) -> str:
        return f"{identifier(self.namespace)}.{identifier(table)}"

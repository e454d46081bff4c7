"""Load Gold tables into the warehouse."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from ledgerloom.errors import LedgerError, MissingInputError
from ledgerloom.functions.sql import literal
from ledgerloom.model.dimensions import STAR_DIMENSIONS
from ledgerloom.model.movements import MOVEMENTS_TABLE
from ledgerloom.model.star import FACT_TABLE, Star
from ledgerloom.session import run_concurrently
from ledgerloom.sources.folders import list_gold_tables, list_gold
from ledgerloom.sources.inventory import get_latest_versions
from ledgerloom.storage.layers import resolve_current_folder, read_layer
from ledgerloom.storage.warehouse import (
    CreateMode,
    PreparedLoad,
    Warehouse,
    WriteMode,
    conform_types,
)

log = logging.getLogger(__name__)

# Identifies warehouse tables that are loaded automatically.
TABLE_SUFFIX = "_rpa"

TABLE_DESCRIPTIONS = {
    "dim_instituicao": "Institutions whose ledgers are consolidated",
    "dim_tipo_lancamento": "Entry types, such as inflow and outflow",
    "dim_categoria": "Items of the chart of accounts, each with its category",
    "dim_conta": "Bank accounts and cash boxes",
    "dim_centro_custo": "Cost centres that entries are booked to",
    "dim_forma_pagamento": "Payment methods",
    "dim_fornecedor": "Suppliers",
    "dim_tempo": "Times at which entries are dated, with calendar attributes",
    "dim_origem": "Where entries come from: payables, receivables, plans or one-off bookings",
    "dim_pessoa": "Contributors",
    FACT_TABLE: "Cash flow, one row per ledger entry",
    MOVEMENTS_TABLE: "Financial movements with signed amounts, one row per ledger entry",
}


@dataclass(frozen=True)
class TableLoadResult:
    """Result of loading one warehouse table: its row count after the load, or the error message."""

    table: str
    version: str
    rows: int | None = None
    error: str | None = None


def _get_table_description(name: str) -> str:
    return TABLE_DESCRIPTIONS.get(name, f"Gold table {name}")


def _prepare_load(
    warehouse: Warehouse, path: str, name: str, write: WriteMode, create: CreateMode
) -> PreparedLoad:
    batch_df = conform_types(read_layer(warehouse.spark, path))
    return warehouse.prepare(
        batch_df, name + TABLE_SUFFIX, write, create, _get_table_description(name)
    )


def load_latest(
    warehouse: Warehouse,
    folder: str,
    write: WriteMode = WriteMode.APPEND,
    create: CreateMode = CreateMode.IF_NEEDED,
) -> list[TableLoadResult]:
    """Load the latest version of each table in a Gold folder, continuing if a table fails.

    Appending does not deduplicate. For full snapshots use `WriteMode.TRUNCATE` or `full_refresh`.
    """
    folder = resolve_current_folder(warehouse.spark, folder)

    def try_load_table(version: str, name: str) -> TableLoadResult:
        try:
            load = _prepare_load(warehouse, f"{folder}/{version}", name, write, create)
            return TableLoadResult(load.table, version, *warehouse.publish([load]))
        except (LedgerError, PySparkException, Py4JJavaError) as error:
            reason = " ".join(str(error).splitlines()[:2])
            log.error("Could not load %s: %s", version, reason)
            return TableLoadResult(name + TABLE_SUFFIX, version, error=reason)

    latest_versions = get_latest_versions(list_gold(warehouse.spark, folder)).collect()
    if not latest_versions:
        log.warning("There is nothing to load in %s", folder)
    load_tasks = {
        table.table_name: partial(
            try_load_table, table.object_path.rpartition("/")[2], table.table_name
        )
        for table in latest_versions
    }
    return list(run_concurrently(warehouse.spark, load_tasks).values())


def full_refresh(
    warehouse: Warehouse,
    folder: str,
    write: WriteMode = WriteMode.TRUNCATE,
    create: CreateMode = CreateMode.IF_NEEDED,
) -> list[TableLoadResult]:
    """Replace the warehouse tables with a Gold folder's Parquet tables in an all-or-nothing load.

    Dimensions are written before the fact table. A failure aborts the load before any table is
    swapped. Appends are the exception: they can't be rolled back, so they run sequentially after
    all tables have been validated.
    """
    spark = warehouse.spark
    folder = resolve_current_folder(spark, folder)
    table_names = [
        entry.name.removesuffix(".parquet") for entry in list_gold_tables(spark, folder)
    ]
    if not table_names:
        raise MissingInputError(f"There is no Parquet table in {folder}")
    prepare_tasks = {
        name: partial(
            _prepare_load, warehouse, f"{folder}/{name}.parquet", name, write, create
        )
        for name in table_names
    }
    loads = run_concurrently(
        spark,
        {name: task for name, task in prepare_tasks.items() if name != FACT_TABLE},
    )
    if FACT_TABLE in prepare_tasks:
        loads[FACT_TABLE] = prepare_tasks[FACT_TABLE]()
    row_counts = warehouse.publish(list(loads.values()))
    return [
        TableLoadResult(loads[name].table, f"{name}.parquet", n)
        for name, n in zip(loads, row_counts)
    ]


def load_movement_model(
    warehouse: Warehouse, tables: Mapping[str, DataFrame], load_time: datetime
) -> None:
    """Overwrite both movement model tables, adding the load timestamp to each movement."""
    loads = []
    for name, df in tables.items():
        audit_cols = (
            [f"{literal(load_time)} AS data_carga"] if name == MOVEMENTS_TABLE else []
        )
        batch_df = conform_types(df.selectExpr("*", *audit_cols))
        loads.append(
            warehouse.prepare(
                batch_df, name, "truncate", description=_get_table_description(name)
            )
        )
    warehouse.publish(loads)


def read_published_star(warehouse: Warehouse) -> Star:
    """Read the star schema from the warehouse, casting amounts back to decimal."""
    fact_df = warehouse.read(FACT_TABLE + TABLE_SUFFIX)
    return Star(
        {d.table: warehouse.read(d.table + TABLE_SUFFIX) for d in STAR_DIMENSIONS},
        fact_df.withColumn("valor", fact_df["valor"].cast("decimal(18,2)")),
    )

"""Entry points for the history jobs, each reading a directory of input tables.

The merge jobs process snapshots in batches split at the given `cutoffs`, as in a backfill. They
write to `target`, which defaults to a path in the shared scratch directory.
"""

from collections.abc import Iterator, Sequence
from datetime import datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.sql import literal
from ledgerloom.history import accounts, changes, current, star, upsert
from ledgerloom.model.dimensions import WIDE_DIMENSIONS
from ledgerloom.operators.cleansing import union_by_name
from ledgerloom.session import run_concurrently
from ledgerloom.settings import AS_OF
from ledgerloom.sources.tables import read_entries, read_rules, read_table
from ledgerloom.storage.scratch import new_scratch_path, stage

CUTOFFS = (datetime(2026, 7, 1),)


def _split_by_cutoffs(
    rows: DataFrame, time_column: str, cutoffs: Sequence[datetime]
) -> Iterator[DataFrame]:
    for start, end in pairwise([None, *sorted(cutoffs), None]):
        rows_from_start = (
            rows if start is None else rows.filter(f"{time_column} >= {literal(start)}")
        )
        yield (
            rows_from_start
            if end is None
            else rows_from_start.filter(f"{time_column} < {literal(end)}")
        )


def _backfill(
    rows: DataFrame,
    dimension: current.Scd1Dimension,
    path: str,
    cutoffs: Sequence[datetime],
) -> DataFrame:
    for batch in _split_by_cutoffs(rows, "exported_at", cutoffs):
        merged = current.scd1_merge(batch, dimension, path)
    return merged


def scd1_counterparty_merge(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoffs: Sequence[datetime] = CUTOFFS,
) -> DataFrame:
    """Merge exports into the SCD1 supplier and person dimensions, with stable surrogate keys."""
    target = target or new_scratch_path(spark, "counterparties")
    rows = read_table(spark, data_dir, "snapshot_rows")
    dimensions = {"dim_fornecedor": current.SUPPLIERS, "dim_pessoa": current.PERSONS}
    merges = {
        name: partial(_backfill, rows, dimension, f"{target}/{name}", cutoffs)
        for name, dimension in dimensions.items()
    }
    return union_by_name(
        table.selectExpr(f"'{name}' AS table_name", "* EXCEPT (last_exported_at)")
        for name, table in run_concurrently(spark, merges).items()
    )


def scd1_category_merge(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoffs: Sequence[datetime] = CUTOFFS,
) -> DataFrame:
    """Merge exports into the SCD1 category dimension, marking items no longer used as inactive."""
    target = target or new_scratch_path(spark, "categories")
    rows = read_table(spark, data_dir, "snapshot_rows")
    categories = _backfill(rows, current.CATEGORIES, target, cutoffs)
    return categories.withColumnRenamed("sk", "sk_categoria")


def scd2_account_merge(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoffs: Sequence[datetime] = CUTOFFS,
) -> DataFrame:
    """Merge exports into the SCD2 account dimension, versioning changes of bank or type."""
    target = target or new_scratch_path(spark, "accounts")
    for batch in _split_by_cutoffs(
        read_table(spark, data_dir, "snapshot_rows"), "exported_at", cutoffs
    ):
        history = accounts.scd2_merge(batch, target)
    return history


def account_lookup_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each entry to the account version that was valid on the entry's date."""
    history = accounts.build_account_history(
        read_table(spark, data_dir, "snapshot_rows")
    )
    return accounts.lookup_as_of(read_entries(spark, data_dir), history).selectExpr(
        "row_no", "entry_date AS data", "account_key", "sk_conta", "nome_conta", "banco"
    )


def entry_upsert(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoffs: Sequence[datetime] = CUTOFFS,
) -> DataFrame:
    """Upsert the exports, in order of arrival, into one entry table with soft deletes."""
    target = target or new_scratch_path(spark, "entries")
    for batch in _split_by_cutoffs(
        read_table(spark, data_dir, "snapshot_rows"), "received_at", cutoffs
    ):
        upsert.upsert_entries(batch, target)
    return upsert.read_entries(spark, target)


def historical_star_load(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoffs: Sequence[datetime] = CUTOFFS,
) -> DataFrame:
    """Load the wide star schema incrementally, and return its entries with keys and names."""
    target = target or new_scratch_path(spark, "star")
    rules = read_rules(spark, data_dir)
    levels = stage(
        star.get_cost_center_levels(read_table(spark, data_dir, "cost_centers"))
    )
    for batch in _split_by_cutoffs(
        read_table(spark, data_dir, "snapshot_rows"), "exported_at", cutoffs
    ):
        star.load_star(batch, levels, rules, target, AS_OF)
    dimension_names = (
        "dim_categoria",
        "dim_conta",
        "dim_pessoa",
        "dim_fornecedor",
        "dim_centro_custo",
    )
    return (
        star.read_star(spark, target)
        .entries(*dimension_names)
        .selectExpr(
            "instituicao",
            "line_no",
            "exported_at",
            *(dimension.key for dimension in WIDE_DIMENSIONS),
            "entry_date AS data",
            "amount AS valor",
            *(
                f"{label} AS nome_{label}"
                for label in ("item", "conta", "pessoa", "fornecedor")
            ),
            "nivel",
        )
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a log of inserted, updated and deleted entries from consecutive full exports."""
    return changes.build_change_log(read_table(spark, data_dir, "snapshot_rows"))


def restated_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed months whose totals changed between consecutive exports."""
    return changes.find_restated_months(read_table(spark, data_dir, "snapshot_rows"))

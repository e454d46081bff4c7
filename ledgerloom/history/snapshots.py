"""Helpers for snapshots: raw exports of an institution's full ledger at one `exported_at`.

Rows with the same `instituicao`, `exported_at` and `line_no` are duplicate deliveries of one row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.sql import exprs
from ledgerloom.operators.cleansing import cleanse_cells
from ledgerloom.operators.selection import first_per_key
from ledgerloom.storage.versions import Version

SNAPSHOT_KEYS = ["instituicao", "exported_at"]
LINE_KEYS = [*SNAPSHOT_KEYS, "line_no"]

# The source columns needed to derive an entry's date and signed amount.
AMOUNT_COLUMNS = ("data_lancamento", "tipo", "valor")

# Entry tables are bucketed by institution, so one export rewrites only a small part of a table.
BUCKETS = 32

_LATEST_SNAPSHOTS = "newest_snapshots"


def cleanse_snapshot_rows(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the line keys and the cleansed `columns`, without deduplicating."""
    return cleanse_cells(rows.select(*LINE_KEYS, *columns), columns)


def deduplicate_snapshot_lines(
    rows: DataFrame, columns: Sequence[str], sort_by: Sequence[str] = ()
) -> DataFrame:
    """Return the line keys and the cleansed `columns`, with duplicate lines removed.

    With `sort_by`, deduplication uses a sort that starts with those columns. They are kept in the
    output and must be functionally dependent on the line keys. Input already partitioned by some
    of them needs no further shuffle, and is returned in that sort order.
    """
    lines = rows.select(*dict.fromkeys([*LINE_KEYS, *columns, *sort_by]))
    if not sort_by:
        return cleanse_cells(lines.distinct(), columns)
    dedup_window = Window.partitionBy(*sort_by, *lines.drop(*sort_by).columns).orderBy(
        "line_no"
    )
    numbered = lines.withColumn("delivery", F.row_number().over(dedup_window))
    return cleanse_cells(numbered.filter("delivery = 1").drop("delivery"), columns)


def filter_rows_with_id(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the cleansed rows with a non-empty `id_lancamento`."""
    return cleanse_snapshot_rows(rows, ["id_lancamento", *columns]).filter(
        "id_lancamento <> ''"
    )


def deduplicate_snapshot_entries(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate by snapshot and entry ID, keeping the row with the lowest line number."""
    return first_per_key(
        filter_rows_with_id(rows, columns),
        [*SNAPSHOT_KEYS, "id_lancamento"],
        ["line_no"],
    )


def build_snapshot_calendar(rows: DataFrame) -> DataFrame:
    """Return each snapshot's row count (`delivered`) and the previous and next export times."""
    institution_window = "OVER (PARTITION BY instituicao ORDER BY exported_at)"
    return (
        rows.groupBy(SNAPSHOT_KEYS)
        .agg(*exprs("count(*) AS delivered"))
        .selectExpr(
            "*",
            f"lag(exported_at) {institution_window} AS previous_exported_at",
            f"lead(exported_at) {institution_window} AS next_exported_at",
        )
    )


def update_latest_snapshots(store: Version, rows: DataFrame) -> DataFrame:
    """Update and return the stored table of each institution's latest `exported_at`."""
    snapshots = store.together_with(_LATEST_SNAPSHOTS, rows.select(SNAPSHOT_KEYS))
    latest_snapshots = snapshots.groupBy("instituicao").agg(
        *exprs("max(exported_at) AS exported_at")
    )
    return store.replace(_LATEST_SNAPSHOTS, latest_snapshots)


def newest_snapshots(store: Version) -> DataFrame:
    """Read the table maintained by `update_latest_snapshots`."""
    return store.read(_LATEST_SNAPSHOTS)

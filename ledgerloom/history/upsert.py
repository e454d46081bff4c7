"""Idempotent upserts of snapshots into a table with one row per ledger entry."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.sql import exprs
from ledgerloom.history.snapshots import (
    AMOUNT_COLUMNS,
    BUCKETS,
    filter_rows_with_id,
    newest_snapshots,
    update_latest_snapshots,
)
from ledgerloom.operators.cleansing import fill_defaults
from ledgerloom.operators.entries import add_typed_columns
from ledgerloom.operators.joins import lookup_join
from ledgerloom.storage.versions import Version

_ENTRIES = "entries"


def upsert_entries(rows: DataFrame, path: str, num_buckets: int = BUCKETS) -> None:
    """Upsert snapshot rows into the entry table at `path`.

    The merge uses only min and max, so it is idempotent and independent of arrival order, and a
    snapshot may be split across batches. Only the buckets of the institutions in `rows` are
    rewritten; choose `num_buckets` to suit the table's size.
    """
    store = Version(rows.sparkSession, path)
    incoming = filter_rows_with_id(rows, [*AMOUNT_COLUMNS, "codigo_item", "fornecedor"])
    candidates = fill_defaults(add_typed_columns(incoming)).selectExpr(
        "instituicao",
        "id_lancamento",
        "exported_at AS first_exported_at",
        """struct(exported_at AS last_exported_at, ~line_no AS precedence,
                  entry_date AS data, codigo_item, fornecedor, signed_amount) AS latest""",
    )

    def merge(combined: DataFrame) -> DataFrame:
        return combined.groupBy("instituicao", "id_lancamento").agg(
            *exprs(
                "min(first_exported_at) AS first_exported_at", "max(latest) AS latest"
            )
        )

    store.merge_buckets(_ENTRIES, candidates, "instituicao", num_buckets, merge)
    update_latest_snapshots(store, rows)
    store.commit()


def read_entries(spark: SparkSession, path: str) -> DataFrame:
    """Read entries, setting `is_deleted` on any absent from their institution's latest snapshot."""
    store = Version(spark, path)
    entries = store.read(_ENTRIES).selectExpr("* EXCEPT (latest)", "latest.*")
    with_latest_export = lookup_join(
        entries, newest_snapshots(store), ["instituicao"], spread_by="id_lancamento"
    )
    return with_latest_export.selectExpr(
        "* EXCEPT (precedence, exported_at)",
        "last_exported_at < exported_at AS is_deleted",
    )

"""Streaming jobs over snapshot rows, where each export contains an institution's full ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.money import CASH_FLOW, CASH_FLOW_TOTALS
from ledgerloom.functions.sql import exprs
from ledgerloom.history.snapshots import (
    AMOUNT_COLUMNS,
    LINE_KEYS,
    SNAPSHOT_KEYS,
    filter_rows_with_id,
    deduplicate_snapshot_lines,
    update_latest_snapshots,
)
from ledgerloom.operators.entries import add_typed_columns
from ledgerloom.storage.scratch import stage
from ledgerloom.storage.versions import Version
from ledgerloom.streaming.sink import start_updates

_ENTRIES_TABLE = "entries"
_MONTHS_TABLE = "months"
_COUNTED_LINES_TABLE = "counted_lines"

_LINES_PER_PARTITION = 50_000


def emit_new_entries(
    rows: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Append each entry to the entries table once, in the first micro-batch containing its ID.

    Deduplication runs in two stages to limit skew. The first salts the key by line range, so that
    an ID repeated on many lines of a large export doesn't overload one task.
    """
    entry_keys = ["instituicao", "id_lancamento"]
    salted_df = add_typed_columns(filter_rows_with_id(rows, AMOUNT_COLUMNS)).selectExpr(
        *entry_keys,
        "exported_at",
        "line_no",
        "entry_date AS data",
        "signed_amount",
        f"line_no DIV {_LINES_PER_PARTITION} AS part",
    )
    new_entries_df = (
        salted_df.dropDuplicates([*entry_keys, "part"])
        .drop("part")
        .dropDuplicates(entry_keys)
    )
    return start_updates(
        new_entries_df,
        path,
        lambda batch_df, store: store.append(_ENTRIES_TABLE, batch_df),
        every,
    )


def read_new_entries(spark: SparkSession, path: str) -> DataFrame:
    """Read all entries appended by `emit_new_entries`."""
    return Version(spark, path).read(_ENTRIES_TABLE)


def track_monthly_cash_flow(
    rows: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally aggregate monthly cash flow for each institution's latest snapshot.

    A snapshot may span micro-batches and rows may be redelivered, so the job tracks counted lines
    in 64-bit bitmaps. These are evicted when a newer snapshot arrives, so the state scales with
    the current ledgers rather than the full export history.
    """

    def update_cash_flow(batch_df: DataFrame, store: Version) -> None:
        lines_df = add_typed_columns(
            deduplicate_snapshot_lines(batch_df, AMOUNT_COLUMNS)
        ).selectExpr(
            *LINE_KEYS,
            "month_start",
            "signed_amount",
            "shiftright(line_no, 6) AS word",
            "shiftleft(1L, int(line_no & 63)) AS bit",
        )
        if _COUNTED_LINES_TABLE in store:
            lines_df = lines_df.join(
                store.read(_COUNTED_LINES_TABLE), [*SNAPSHOT_KEYS, "word"], "left"
            )
            lines_df = lines_df.filter("coalesce(bits, 0) & bit = 0").drop("bits")
        new_lines_df = stage(lines_df)
        latest_df = update_latest_snapshots(store, new_lines_df)

        new_bits_df = new_lines_df.selectExpr(*SNAPSHOT_KEYS, "word", "bit AS bits")
        grouped_bits = store.together_with(_COUNTED_LINES_TABLE, new_bits_df).groupBy(
            *SNAPSHOT_KEYS, "word"
        )
        bitmaps_df = grouped_bits.agg(*exprs("bit_or(bits) AS bits"))
        store.replace(
            _COUNTED_LINES_TABLE, bitmaps_df.join(latest_df, SNAPSHOT_KEYS, "left_semi")
        )

        month_keys = [*SNAPSHOT_KEYS, "month_start"]
        batch_totals_df = new_lines_df.groupBy(month_keys).agg(
            *exprs("count(*) AS entries", *CASH_FLOW)
        )
        current_df = store.together_with(_MONTHS_TABLE, batch_totals_df).join(
            latest_df, SNAPSHOT_KEYS, "left_semi"
        )
        totals_df = current_df.groupBy(month_keys).agg(
            *exprs("sum(entries) AS entries", *CASH_FLOW_TOTALS)
        )
        store.replace(_MONTHS_TABLE, totals_df)

    return start_updates(
        rows.select(*LINE_KEYS, *AMOUNT_COLUMNS), path, update_cash_flow, every
    )


def read_monthly_cash_flow(spark: SparkSession, path: str) -> DataFrame:
    """Read the table maintained by `track_monthly_cash_flow`."""
    monthly_df = Version(spark, path).read(_MONTHS_TABLE)
    return monthly_df.selectExpr(
        "instituicao", "month_start", "* EXCEPT (instituicao, month_start)"
    )

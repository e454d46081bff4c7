"""Change data capture between an institution's consecutive snapshots."""

from pyspark.sql import DataFrame

from ledgerloom.functions.money import NET, to_money, total
from ledgerloom.functions.sql import exprs
from ledgerloom.history.snapshots import (
    AMOUNT_COLUMNS,
    SNAPSHOT_KEYS,
    deduplicate_snapshot_entries,
    build_snapshot_calendar,
    deduplicate_snapshot_lines,
)
from ledgerloom.operators.entries import add_typed_columns
from ledgerloom.operators.joins import lookup_join
from ledgerloom.storage.scratch import stage

TRACKED_COLUMNS = (
    "data_lancamento",
    "tipo",
    "codigo_item",
    "conta",
    "centro_custo",
    "fornecedor",
    "valor",
)


def build_change_log(rows: DataFrame) -> DataFrame:
    """Return each snapshot's inserts, updates and deletes relative to the previous snapshot.

    Each record is compared with the previous and next records of the same entry. The snapshot
    calendar is used to detect whether the entry was missing from a snapshot in between.
    """
    entries = add_typed_columns(
        deduplicate_snapshot_entries(rows, TRACKED_COLUMNS)
    ).selectExpr(
        *SNAPSHOT_KEYS,
        "id_lancamento",
        f"struct(exported_at, signed_amount, {', '.join(TRACKED_COLUMNS)}) AS this",
    )
    calendar = build_snapshot_calendar(rows)
    with_calendar = lookup_join(
        entries, calendar, SNAPSHOT_KEYS, spread_by="id_lancamento", weight="delivered"
    )
    entry_window = "OVER (PARTITION BY instituicao, id_lancamento ORDER BY exported_at)"
    with_adjacent = with_calendar.selectExpr(
        "*",
        f"lag(this) {entry_window} AS prior",
        f"lead(exported_at) {entry_window} AS seen_next_at",
    )
    diff_exprs = ", ".join(
        f"IF(this.{c} <> prior.{c}, '{c}', NULL)" for c in TRACKED_COLUMNS
    )
    with_diffs = with_adjacent.selectExpr(
        "*",
        "prior.exported_at = previous_exported_at AS stayed",
        f"concat_ws(',', {diff_exprs}) AS differing",
    )
    changes_expr = """stack(2,
        exported_at,
        CASE WHEN stayed THEN IF(differing = '', NULL, 'update')
             WHEN previous_exported_at IS NOT NULL THEN 'insert' END,
        IF(stayed, differing, NULL), IF(stayed, prior.signed_amount, NULL), this.signed_amount,

        next_exported_at,
        IF(next_exported_at IS DISTINCT FROM seen_next_at, 'delete', NULL),
        NULL, this.signed_amount, NULL
    ) AS (changed_at, change_kind, changed_columns, old_amount, new_amount)"""
    return (
        with_diffs.selectExpr("instituicao", "id_lancamento", changes_expr)
        .filter("change_kind IS NOT NULL")
        .selectExpr(
            "instituicao",
            "changed_at AS exported_at",
            "* EXCEPT (instituicao, changed_at)",
        )
    )


def find_restated_months(rows: DataFrame) -> DataFrame:
    """Find months already closed at one export whose entry count or net changed in the next."""
    monthly_totals = stage(
        add_typed_columns(deduplicate_snapshot_lines(rows, AMOUNT_COLUMNS))
        .groupBy(*SNAPSHOT_KEYS, "month_start")
        .agg(*exprs("count(*) AS entries", f"{NET} AS net"))
    )
    # Emit each month's totals twice: as new values for this snapshot and old values for the next.
    comparison_rows = monthly_totals.join(
        build_snapshot_calendar(monthly_totals), SNAPSHOT_KEYS
    ).selectExpr(
        "instituicao",
        "month_start",
        "entries",
        "net",
        """stack(2, exported_at, previous_exported_at, true, next_exported_at, exported_at, false)
           AS (exported_at, previous_exported_at, is_new)""",
    )
    is_closed_month = (
        "exported_at IS NOT NULL AND month_start < trunc(previous_exported_at, 'month')"
    )
    return (
        comparison_rows.filter(is_closed_month)
        .groupBy(*SNAPSHOT_KEYS, "month_start", "previous_exported_at")
        .agg(
            *exprs(
                "sum(IF(is_new, 0, entries)) AS old_entries",
                "sum(IF(is_new, entries, 0)) AS new_entries",
                f"{total('IF(is_new, 0, net)')} AS old_net",
                f"{total('IF(is_new, net, 0)')} AS new_net",
            )
        )
        .filter("old_entries <> new_entries OR old_net <> new_net")
        .selectExpr("*", f"{to_money('new_net - old_net')} AS net_change")
    )

"""FIFO matching of the two sides of transfers between an institution's own accounts.

For each institution and amount, payments are matched in order to the earliest unmatched receipt
dated the same day or up to `max_days` later. This rule is sequential, but same-day payments are
interchangeable, as are same-day receipts. It therefore runs on daily counts, which are bounded by
the number of calendar days, and the individual entries are then paired by position in parallel.
"""

from pyspark.sql import DataFrame

from ledgerloom.functions.sql import exprs
from ledgerloom.operators.entries import get_cash_movements
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.ordering import with_group_row_number
from ledgerloom.storage.scratch import stage

IS_TRANSFER = "startswith(codigo_categoria, '4.')"

_QUEUE_KEYS = ["instituicao", "size"]
_QUEUE_DAY_KEYS = [*_QUEUE_KEYS, "entry_date"]


def match_transfers(entries: DataFrame, max_days: int = 3) -> DataFrame:
    """Return each dated transfer entry with its match and days in transit (null if unmatched)."""
    transfers = get_cash_movements(entries).filter(
        f"entry_date IS NOT NULL AND {IS_TRANSFER}"
    )
    # Materialize first so that sampling for the sort doesn't scan and parse the ledger again.
    transfers = stage(transfers.select("row_no", "side", *_QUEUE_DAY_KEYS))
    numbered = with_group_row_number(
        transfers, [*_QUEUE_DAY_KEYS, "side"], ["row_no"], "nth", size="of_day"
    )
    with_match_counts = lookup_join(
        numbered,
        _plan_daily_matches(numbered, max_days),
        _QUEUE_DAY_KEYS,
        spread_by="row_no",
        weight="entries",
    )
    # Receipts get queue positions 1, 2, ...; a matched payment gets the position of its receipt.
    with_position = with_match_counts.selectExpr(
        "*",
        """CASE WHEN side = 'in' THEN received_before + nth
                WHEN nth <= matched THEN passed + nth END AS place""",
    )
    unmatched_key = "IF(place IS NULL, row_no, NULL)"
    pair_window = (
        f"OVER (PARTITION BY instituicao, size, place, {unmatched_key} ORDER BY side)"
    )
    entry = "struct(row_no, entry_date)"
    paired = with_position.selectExpr(
        "*",
        f"coalesce(lag({entry}) {pair_window}, lead({entry}) {pair_window}) AS partner",
    )
    return paired.selectExpr(
        "row_no",
        "instituicao",
        "IF(side = 'in', 'received', 'sent') AS side",
        "entry_date AS data",
        "size AS amount",
        "partner.row_no AS partner_row_no",
        "abs(datediff(partner.entry_date, entry_date)) AS days_in_transit",
    )


def _plan_daily_matches(transfers: DataFrame, max_days: int) -> DataFrame:
    """Count consumed or expired receipts (`passed`) and `matched` payments per queue and day."""
    date_window = "PARTITION BY instituicao, size ORDER BY unix_date(entry_date)"
    daily_counts = (
        transfers.groupBy(_QUEUE_DAY_KEYS)
        .agg(
            *exprs(
                "count_if(side = 'out') AS sent", "count_if(side = 'in') AS received"
            )
        )
        .selectExpr(
            "*",
            f"sum(received) OVER ({date_window}) - received AS received_before",
            f"sum(received) OVER ({date_window} RANGE BETWEEN UNBOUNDED PRECEDING "
            f"AND {max_days} FOLLOWING) AS within_reach",
        )
    )
    queues = daily_counts.groupBy(_QUEUE_KEYS).agg(
        *exprs(
            "sort_array(collect_list("
            "struct(entry_date, sent, received, received_before, within_reach))) AS days"
        )
    )
    consumed_counts = """aggregate(days, array(0L), (used, day) -> array_append(used,
        least(greatest(element_at(used, -1), day.received_before) + day.sent, day.within_reach)))"""
    daily_states = queues.selectExpr(
        *_QUEUE_KEYS, f"inline(arrays_zip(days, {consumed_counts})) AS (day, used)"
    )
    receipt_offset = "greatest(used, day.received_before)"
    return daily_states.filter("day IS NOT NULL").selectExpr(
        *_QUEUE_KEYS,
        "day.entry_date",
        "day.sent + day.received AS entries",
        "day.received_before",
        f"{receipt_offset} AS passed",
        f"least(day.sent, day.within_reach - {receipt_offset}) AS matched",
    )

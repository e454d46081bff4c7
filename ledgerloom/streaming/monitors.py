"""Streaming monitors for export delivery outages and high weekly net outflow."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.money import total
from ledgerloom.functions.sql import exprs
from ledgerloom.functions.times import whole_days_between
from ledgerloom.operators.entries import add_typed_columns
from ledgerloom.sources.inventory import STALE_AFTER_DAYS, get_bronze_exports
from ledgerloom.storage.scratch import stage
from ledgerloom.storage.versions import Version
from ledgerloom.streaming.sink import start_updates

OUTFLOW_LIMIT = Decimal("10000.00")

_PERIODS_TABLE = "periods"
_ALERTS_TABLE = "alerts"
_WINDOW_KEY = ["instituicao", "window_start"]
_DAYS_PER_WEEK = 7

# SQL templates for the aggregates computed over each window's signed amounts.
_MEASURES = {
    "inflow": total("greatest({amount}, 0)"),
    "outflow": total("greatest(-{amount}, 0)"),
    "payments": "count_if({amount} < 0)",
    "largest_payment": "max(-{amount})",
}


def _aggregate_periods(intervals: DataFrame, *keys: str) -> DataFrame:
    return intervals.groupBy("folder", *exprs(*keys)).agg(
        *exprs(
            "min(first_time) AS first_time",
            "max(last_time) AS last_time",
            "sum(files) AS files",
            "sum(total_bytes) AS total_bytes",
        )
    )


def track_delivery_periods(
    listing: DataFrame,
    path: str,
    max_gap_days: int = STALE_AFTER_DAYS,
    every: str | None = None,
) -> StreamingQuery:
    """Sessionise each Bronze folder's exports into periods of continuous delivery.

    A gap of more than `max_gap_days` whole days starts a new period. Each batch is pre-aggregated
    to one interval per folder and day, then merged with the stored periods. A late file can thus
    bridge two periods, and high-volume folders don't cause skew.
    """
    arrivals = get_bronze_exports(listing).selectExpr(
        "folder",
        "file_time AS first_time",
        "file_time AS last_time",
        "1L AS files",
        "size_bytes AS total_bytes",
    )
    window_spec = "PARTITION BY folder ORDER BY first_time, last_time"
    previous_end = f"max(last_time) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    starts_period = f"{whole_days_between('reached', 'first_time')} > {max_gap_days}"

    def process_batch(batch: DataFrame, store: Version) -> None:
        daily_intervals = _aggregate_periods(batch, "date(first_time) AS day").drop(
            "day"
        )
        with_period_ids = (
            store.together_with(_PERIODS_TABLE, daily_intervals)
            .selectExpr("*", f"{previous_end} AS reached")
            .selectExpr(
                "*", f"count_if({starts_period}) OVER ({window_spec}) AS period"
            )
        )
        store.replace(
            _PERIODS_TABLE, _aggregate_periods(with_period_ids, "period").drop("period")
        )

    return start_updates(arrivals, path, process_batch, every)


def read_delivery_periods(spark: SparkSession, path: str) -> DataFrame:
    """Read the delivery periods, each with the length of the preceding outage in whole days."""
    previous_end = "lag(last_time) OVER (PARTITION BY folder ORDER BY first_time)"
    periods = (
        Version(spark, path)
        .read(_PERIODS_TABLE)
        .selectExpr("*", f"{previous_end} AS silent_since")
    )
    return periods.selectExpr(
        "* EXCEPT (silent_since)",
        f"{whole_days_between('silent_since', 'first_time')} AS outage_days",
    )


def _compute_sliding_totals(entries: DataFrame, days: int) -> DataFrame:
    """Compute each institution's totals over windows of `days` days that slide by one day.

    Windows that start in the same week are aggregated as columns of one row and unpivoted after the
    shuffle. With seven-day windows, each entry then updates at most two rows instead of seven.
    """
    week_window = F.window(
        "entry_time", f"{days + _DAYS_PER_WEEK - 1} days", f"{_DAYS_PER_WEEK} days"
    )
    windowed = entries.select(
        "instituicao", "entry_date", "signed_amount", week_window
    ).selectExpr(
        "*", "date(window.start) AS week", "datediff(entry_date, window.start) AS day"
    )
    offsets = range(_DAYS_PER_WEEK)
    amount_exprs = [
        f"IF(day BETWEEN {n} AND {n + days - 1}, signed_amount, NULL)" for n in offsets
    ]
    agg_exprs = [
        f"{template.format(amount=amount_exprs[n])} AS {name}_{n}"
        for name, template in _MEASURES.items()
        for n in offsets
    ]
    stack_args = ", ".join(
        f"week + {n}, week + {n + days}, "
        + ", ".join(f"{name}_{n}" for name in _MEASURES)
        for n in offsets
    )
    columns = ", ".join(["window_start", "window_end", *_MEASURES])
    return (
        windowed.groupBy("instituicao", "week")
        .agg(*exprs(*agg_exprs))
        .selectExpr(
            "instituicao", f"stack({_DAYS_PER_WEEK}, {stack_args}) AS ({columns})"
        )
        .filter("inflow > 0 OR outflow > 0")
    )


def track_outflow_alerts(
    ledger: DataFrame,
    path: str,
    limit: Decimal = OUTFLOW_LIMIT,
    days: int = 7,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain alerts for sliding windows in which an institution's net outflow exceeds `limit`.

    Spark's state store holds the totals for every window. Each batch emits the windows of the weeks
    it changed, and their alerts are raised, updated or cleared accordingly.
    """
    entries = add_typed_columns(ledger).filter(
        "signed_amount <> 0 AND entry_time IS NOT NULL"
    )
    # Outflow never decreases, so a window at or below the limit can't have an alert to clear.
    windows = _compute_sliding_totals(entries, days).filter(f"outflow > {limit}")
    exceeds_limit = f"outflow - inflow > {limit}"
    # Alerts with a null institution are never updated, but are deduplicated if re-emitted unchanged.
    match_condition = F.expr(
        "old.instituicao <=> new.instituicao AND old.window_start = new.window_start AND "
        "(old.instituicao IS NOT NULL OR (old.inflow = new.inflow AND old.outflow = new.outflow))"
    )

    def process_batch(candidates: DataFrame, store: Version) -> None:
        if _ALERTS_TABLE in store:
            active_alerts = store.read(_ALERTS_TABLE)
            flagged = candidates.join(
                active_alerts.selectExpr(*_WINDOW_KEY, "true AS stood"),
                _WINDOW_KEY,
                "left",
            )
            updates = stage(flagged.filter(f"stood OR {exceeds_limit}").drop("stood"))
            unchanged = active_alerts.alias("old").join(
                updates.alias("new"), match_condition, "left_anti"
            )
            candidates = unchanged.unionByName(updates)
        store.replace(_ALERTS_TABLE, candidates.filter(exceeds_limit))

    return start_updates(windows, path, process_batch, every)


def read_outflow_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Read the active outflow alerts."""
    return Version(spark, path).read(_ALERTS_TABLE)

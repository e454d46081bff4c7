"""Ledger entry operators: type conversion, period filtering and deduplication."""

from datetime import date

from pyspark.sql import DataFrame

from ledgerloom.functions.parsing import (
    apply_sign,
    entry_sign,
    parse_amount,
    parse_time,
)
from ledgerloom.functions.sql import literal, with_sql_columns
from ledgerloom.functions.text import is_present, present_or_null
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.selection import fingerprint, first_per_key


def add_typed_columns(ledger: DataFrame, decimal_mark: str = ",") -> DataFrame:
    """Add the typed columns used by reports, leaving the source string columns unchanged.

    Adds `entry_time`, `entry_date`, `month_start`, `amount` (with its original sign), `sinal` and
    `signed_amount`, each null where the source value can't be parsed. Unused columns are pruned,
    and filters on the string columns are still pushed down to the scan.
    """
    parsed = with_sql_columns(
        ledger,
        entry_time=parse_time("data_lancamento"),
        amount=parse_amount("valor", decimal_mark),
        sinal=entry_sign("tipo"),
    )
    return with_periods_and_signs(
        with_sql_columns(parsed, entry_date="date(entry_time)")
    )


def with_periods_and_signs(entries: DataFrame) -> DataFrame:
    """Add `month_start` and `signed_amount`, derived from `entry_date`, `amount` and `sinal`."""
    return with_sql_columns(
        entries,
        month_start="trunc(entry_date, 'month')",
        signed_amount=apply_sign("amount", "sinal"),
    )


def filter_on_parsed_column(
    entries: DataFrame, column: str, condition: str
) -> DataFrame:
    """Filter by a condition on a parsed column.

    A generator expression stops the optimiser from inlining the parsing into the filter, while
    still allowing predicate pushdown on other columns.
    """
    with_barrier = entries.selectExpr(
        f"* EXCEPT ({column})", f"stack(1, {column}) AS {column}"
    )
    return with_barrier.filter(condition)


def with_rejection_reason(entries: DataFrame) -> DataFrame:
    """Add `problem`: the first validation check a typed entry fails, or null if it is valid."""
    return entries.selectExpr(
        "*",
        f"""CASE WHEN NOT {is_present("data_lancamento")} THEN 'missing_date'
                 WHEN entry_time IS NULL THEN 'bad_date'
                 WHEN NOT {is_present("valor")} THEN 'missing_amount'
                 WHEN amount IS NULL THEN 'bad_amount'
                 WHEN sinal IS NULL THEN 'unknown_type' END AS problem""",
    )


def get_cash_movements(entries: DataFrame) -> DataFrame:
    """Return entries with a non-zero signed amount, adding `side` ('in'/'out') and absolute `size`."""
    return filter_on_parsed_column(
        entries, "signed_amount", "signed_amount <> 0"
    ).selectExpr(
        "*", "IF(signed_amount > 0, 'in', 'out') AS side", "abs(signed_amount) AS size"
    )


def payments(entries: DataFrame) -> DataFrame:
    """Return the typed entries that are cash outflows, with the absolute amount as `size`."""
    outflows = filter_on_parsed_column(entries, "signed_amount", "signed_amount < 0")
    return outflows.selectExpr("*", "-signed_amount AS size")


def filter_period(
    ledger: DataFrame, start: date, end: date, institutions: DataFrame | None = None
) -> DataFrame:
    """Return entries dated from `start` to `end` inclusive, with their `entry_time`.

    If `institutions` is given, only entries for those institutions are kept. An already typed
    ledger is filtered on `entry_date`, which enables file skipping. In an untyped ledger, only date
    strings containing one of the period's years are parsed.
    """
    between_clause = f"BETWEEN {literal(start)} AND {literal(end)}"
    if "entry_date" in ledger.columns:
        in_period = ledger.filter(f"entry_date {between_clause}")
    else:
        year_filters = (
            f"contains(data_lancamento, '{digits}')"
            for digits in _year_substrings(start, end)
        )
        candidates = ledger.filter(" OR ".join(year_filters) or "false")
        parsed = with_sql_columns(candidates, entry_time=parse_time("data_lancamento"))
        in_period = filter_on_parsed_column(
            parsed, "entry_time", f"date(entry_time) {between_clause}"
        )
    if institutions is None:
        return in_period
    names = institutions.select("instituicao").distinct()
    return lookup_join(
        in_period,
        names,
        names.columns,
        spread_by="row_no",
        counted_in=ledger,
        how="inner",
    )


def _year_substrings(start: date, end: date) -> range:
    """Return the period's years, or century prefixes for long periods, to prefilter date strings."""
    if end.year - start.year < 5:
        return range(start.year, end.year + 1)
    return range(max(start.year // 100, 19), min(end.year // 100, 20) + 1)


def dedupe_entries(ledger: DataFrame, columns: list[str]) -> DataFrame:
    """Deduplicate entries, keeping `columns` from the first occurrence and flagging conflicts.

    Duplicates match on institution and entry id or, without an id, on all columns except `row_no`.
    """
    content_hash = fingerprint([name for name in ledger.columns if name != "row_no"])
    with_keys = ledger.selectExpr(
        "row_no",
        "instituicao",
        *columns,
        f"{present_or_null('id_lancamento')} AS _id",
        f"unhex({content_hash}) AS _content",
    ).selectExpr("*", "IF(_id IS NULL, _content, NULL) AS _anonymous")
    deduplicated = first_per_key(
        with_keys,
        ["instituicao", "_id", "_anonymous"],
        ["row_no"],
        [
            "count(*) AS copies",
            "max(row_no) AS last_row_no",
            "min(_content) <> max(_content) AS conflicting",
        ],
    )
    return deduplicated.select(
        "row_no", "instituicao", *columns, "copies", "last_row_no", "conflicting"
    )

"""Data quality checks for the string-typed ledger and its source exports."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from ledgerloom.functions.money import INFLOW, OUTFLOW, total
from ledgerloom.functions.parsing import (
    entry_sign,
    parse_amount,
    parse_date,
    parse_id,
    parse_time,
)
from ledgerloom.functions.sql import exprs, identifier, literal
from ledgerloom.functions.text import is_present, present_or_null
from ledgerloom.history.snapshots import SNAPSHOT_KEYS, deduplicate_snapshot_lines
from ledgerloom.operators.cleansing import fill_defaults
from ledgerloom.operators.joins import with_group_totals
from ledgerloom.operators.ordering import with_previous_row
from ledgerloom.operators.selection import fingerprint
from ledgerloom.settings import SKETCH_BITS

# Required columns, each mapped to the parser that validates it, or None to check only presence.
REQUIRED_COLUMN_PARSERS: Mapping[str, Callable[[str], str] | None] = {
    "data_lancamento": parse_time,
    "tipo": entry_sign,
    "codigo_categoria": None,
    "conta": None,
    "forma_pagamento": None,
    "valor": parse_amount,
    "id_lancamento": parse_id,
    "numero_lancamento": parse_id,
}

# Start of the date range requested for every export.
EXPORT_START = date(2025, 1, 1)


def status(condition: str) -> str:
    """Return SQL for a check's `status` column: PASS if `condition` holds, otherwise FAIL."""
    return f"IF({condition}, 'PASS', 'FAIL') AS status"


def check_completeness(
    ledger: DataFrame,
    required: Mapping[str, Callable[[str], str] | None] = REQUIRED_COLUMN_PARSERS,
) -> DataFrame:
    """Count missing and unparseable values per institution and required column."""
    violations_df = ledger.selectExpr(
        "instituicao",
        "row_no",
        *(
            f"CASE WHEN NOT {is_present(column)} THEN 'missing' "
            f"WHEN {parser(column) if parser else column} IS NULL THEN 'invalid' END AS {column}"
            for column, parser in required.items()
        ),
    )
    count_exprs = (
        f"struct(count_if({column} = 'missing') AS missing_cells, "
        f"count_if({column} = 'invalid') AS invalid_cells, "
        f"min(IF({column} IS NULL, NULL, row_no)) AS first_bad_row_no) AS {column}"
        for column in required
    )
    return (
        violations_df.groupBy("instituicao")
        .agg(*exprs("count(*) AS entries", *count_exprs))
        .unpivot(["instituicao", "entries"], list(required), "column_name", "found")
        .selectExpr(
            "instituicao",
            "column_name",
            "entries",
            "found.*",
            status("found.first_bad_row_no IS NULL"),
        )
    )


def check_uniqueness(
    ledger: DataFrame, keys: Sequence[str] = ("id_lancamento", "numero_lancamento")
) -> DataFrame:
    """Find groups of duplicates within each institution, by any of `keys` or by the full row."""
    values = {key: present_or_null(key) for key in keys}
    values["whole_row"] = fingerprint(
        [name for name in ledger.columns if name != "row_no"]
    )
    stack_args = ", ".join(f"'{name}', {value}" for name, value in values.items())
    return (
        ledger.selectExpr(
            "row_no",
            "instituicao",
            f"stack({len(values)}, {stack_args}) AS (check_name, value)",
        )
        .filter("value IS NOT NULL")
        .groupBy("check_name", "instituicao", "value")
        .agg(
            *exprs(
                "min(row_no) AS first_row_no",
                "max(row_no) AS last_row_no",
                "count(*) AS copies",
            )
        )
        .filter("copies > 1")
        .selectExpr(
            "check_name",
            "first_row_no",
            "last_row_no",
            "instituicao",
            "IF(check_name = 'whole_row', NULL, value) AS key_value",
            "copies",
        )
    )


def check_export_window(snapshots: DataFrame, start: date = EXPORT_START) -> DataFrame:
    """Count the entries in each snapshot dated before `start` or after the export date."""
    dates_df = deduplicate_snapshot_lines(snapshots, ["data_lancamento"]).selectExpr(
        *SNAPSHOT_KEYS, f"{parse_date('data_lancamento')} AS entry_date"
    )
    counts_df = dates_df.groupBy(SNAPSHOT_KEYS).agg(
        *exprs(
            "count(*) AS entries",
            "count_if(entry_date IS NULL) AS undated",
            f"count_if(entry_date < {literal(start)}) AS too_early",
            "count_if(entry_date > CAST(exported_at AS DATE)) AS too_late",
            "min(entry_date) AS min_date",
            "max(entry_date) AS max_date",
        )
    )
    return counts_df.selectExpr("*", status("too_early + too_late = 0"))


def find_category_conflicts(entries: DataFrame) -> DataFrame:
    """Find booked categories that differ from an item's first one, which the star schema uses."""
    category_totals_df = (
        fill_defaults(entries)
        .groupBy("codigo_item", "codigo_categoria", "instituicao")
        .agg(
            *exprs(
                "count(*) AS entries",
                f"{INFLOW} AS inflow",
                f"{OUTFLOW} AS outflow",
                "min(row_no) AS first_row_no",
            )
        )
        .groupBy("codigo_item", "codigo_categoria")
        .agg(
            *exprs(
                "sum(entries) AS entries",
                "count(*) AS institutions",
                f"{total('inflow')} AS inflow",
                f"{total('outflow')} AS outflow",
                "min(first_row_no) AS first_row_no",
            )
        )
    )
    comparison_df = with_group_totals(
        category_totals_df,
        ["codigo_item"],
        ["min_by(codigo_categoria, first_row_no) AS star_codigo_categoria"],
        spread_by="first_row_no",
    )
    return comparison_df.filter("codigo_categoria <> star_codigo_categoria").selectExpr(
        "codigo_item",
        "codigo_categoria AS booked_codigo_categoria",
        "star_codigo_categoria",
        "* EXCEPT (codigo_item, codigo_categoria, star_codigo_categoria)",
    )


def find_entry_number_gaps(ledger: DataFrame) -> DataFrame:
    """Find gaps in each institution's entry number sequence.

    Numbers are packed into 32-bit bitmaps before the shuffle to reduce the number of rows to sort.
    """

    def max_number_expr(bits: str) -> str:
        return f"word * 32 + length(bin(nullif({bits}, 0))) - 1"

    numbers_df = ledger.selectExpr(
        "instituicao", f"{parse_id('numero_lancamento')} AS number"
    )
    bitmaps_df = numbers_df.groupBy("instituicao", *exprs("number DIV 32 AS word")).agg(
        *exprs(
            "bit_or(shiftleft(1L, int(number & 31))) AS bits",
            "max(number) AS last_number",
        )
    )
    lagged_df = with_previous_row(
        bitmaps_df.filter("last_number IS NOT NULL"),
        ["instituicao"],
        ["word"],
        ["last_number"],
    )
    run_starts_df = lagged_df.selectExpr("*", "explode(sequence(0, 31)) AS bit").filter(
        "getbit(bits & ~shiftleft(bits, 1), bit) = 1"
    )
    prev = f"coalesce({max_number_expr('bits & (shiftleft(1L, bit) - 1)')}, previous.last_number)"
    return (
        run_starts_df.selectExpr(
            "instituicao", f"{prev} + 1 AS gap_start", "word * 32 + bit - 1 AS gap_end"
        )
        .filter("gap_start <= gap_end")
        .selectExpr("*", "gap_end - gap_start + 1 AS absent_numbers")
    )


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Profile each string column: null and blank counts, lengths and approximate distinct count."""
    columns = [name for name, dtype in df.dtypes if dtype == "string"]
    stack_args = ", ".join(f"{literal(name)}, {identifier(name)}" for name in columns)
    unpivoted_df = df.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (column_name, cell)"
    )
    return (
        unpivoted_df.selectExpr("*", f"{present_or_null('cell')} AS present")
        .groupBy("column_name")
        .agg(
            *exprs(
                "count(*) - count(cell) AS null_cells",
                "count(cell) - count(present) AS blank_cells",
                "count(present) AS present_cells",
                "min(length(present)) AS min_length",
                "max(length(present)) AS max_length",
                f"hll_sketch_estimate(hll_sketch_agg(binary(present), {SKETCH_BITS})) "
                "AS distinct_values",
            )
        )
    )

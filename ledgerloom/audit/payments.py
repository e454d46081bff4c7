"""Detection of duplicate payments and monthly recurring payments."""

from datetime import date

from pyspark.sql import DataFrame

from ledgerloom.functions.money import to_money
from ledgerloom.functions.sql import exprs, literal
from ledgerloom.functions.text import is_present
from ledgerloom.functions.times import month_index
from ledgerloom.operators.entries import payments
from ledgerloom.operators.ordering import with_previous_row
from ledgerloom.operators.selection import first_per_key

HAS_SUPPLIER = is_present("fornecedor")
IS_BILL = f"{HAS_SUPPLIER} AND {is_present('numero_documento')} AND {is_present('id_lancamento')}"


def find_duplicate_payments(entries: DataFrame, within_days: int = 7) -> DataFrame:
    """Return payments that repeat a supplier, document and amount within `within_days` days.

    An entry that was exported twice keeps its id and is not reported as a duplicate payment.
    """
    bill_keys = ["instituicao", "fornecedor", "numero_documento", "size"]
    bill_payments = payments(entries).filter(f"entry_date IS NOT NULL AND {IS_BILL}")
    deduplicated = first_per_key(
        bill_payments.select("row_no", "id_lancamento", "entry_date", *bill_keys),
        ["instituicao", "id_lancamento"],
        ["row_no"],
    )
    order_cols = ["entry_date", "row_no"]
    return (
        with_previous_row(
            deduplicated.drop("id_lancamento"), bill_keys, order_cols, order_cols
        )
        .selectExpr(
            "row_no",
            "previous.row_no AS previous_row_no",
            "instituicao",
            "fornecedor",
            "numero_documento",
            "entry_date AS data",
            "datediff(entry_date, previous.entry_date) AS days_apart",
            "size AS amount",
        )
        .filter(f"days_apart <= {within_days}")
    )


def find_recurring_payments(
    entries: DataFrame, as_of: date, min_months: int = 3
) -> DataFrame:
    """Return runs of consecutive months in which a supplier was paid the same amount.

    A run is `ongoing` if it reaches the last complete month before `as_of`.
    """
    group_keys = ["instituicao", "fornecedor", "size"]
    monthly_counts = (
        payments(entries)
        .filter(f"month_start IS NOT NULL AND {HAS_SUPPLIER}")
        .groupBy(*group_keys, "month_start")
        .agg(*exprs("count(*) AS payments"))
    )
    # Gaps and islands: the month index minus the row number is constant across consecutive months.
    row_number = (
        f"row_number() OVER (PARTITION BY {', '.join(group_keys)} ORDER BY month_start)"
    )
    runs = (
        monthly_counts.selectExpr(
            "*", f"{month_index('month_start')} - {row_number} AS run"
        )
        .groupBy(*group_keys, "run")
        .agg(
            *exprs(
                "min(month_start) AS first_month",
                "max(month_start) AS last_month",
                "int(count(*)) AS months",
                "sum(payments) AS payments",
            )
        )
    )
    return runs.filter(f"months >= {min_months}").selectExpr(
        "instituicao",
        "fornecedor",
        "size AS amount",
        "first_month",
        "last_month",
        "months",
        "payments",
        f"{to_money('size * payments')} AS outflow",
        f"last_month >= add_months(trunc({literal(as_of)}, 'month'), -1) AS ongoing",
    )

"""Exact cash flow measures. Outflow is reported as a positive number, and an empty sum is 0."""


def to_money(value: str) -> str:
    """Cast a value to the decimal type used by all reports, replacing null with 0."""
    return f"CAST(coalesce({value}, 0) AS DECIMAL(28,2))"


def total(value: str) -> str:
    """Sum amounts and cast the result with `to_money`."""
    return to_money(f"sum({value})")


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide without rounding, returning null when the denominator is 0."""
    return f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"


# Aggregates over typed entries.
INFLOW = total("greatest(signed_amount, 0)")
OUTFLOW = total("greatest(-signed_amount, 0)")
NET = total("signed_amount")
CASH_FLOW = (
    f"{INFLOW} AS inflow",
    f"{OUTFLOW} AS outflow",
    f"{to_money(f'{INFLOW} - {OUTFLOW}')} AS net",
)

# Rollups of the same three measures over pre-aggregated rows.
CASH_FLOW_TOTALS = tuple(
    f"{total(name)} AS {name}" for name in ("inflow", "outflow", "net")
)

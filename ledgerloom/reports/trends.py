"""Time series reports: monthly cash trends, daily balances and contributor retention.

Entries are aggregated to daily or monthly grain before any window function, so window partition
size is bounded by the date range, regardless of how many entries an institution or account has.
"""

from pyspark.sql import DataFrame

from ledgerloom.functions.labels import account_key
from ledgerloom.functions.money import CASH_FLOW, NET, to_money, safe_divide, total
from ledgerloom.functions.parsing import parse_id
from ledgerloom.functions.sql import exprs
from ledgerloom.functions.times import month_index
from ledgerloom.operators.entries import filter_on_parsed_column


def cash_trend(entries: DataFrame) -> DataFrame:
    """Compute each institution's gap-filled monthly net, balance, deltas and moving average."""
    month_window = "PARTITION BY instituicao ORDER BY month_start"
    month = month_index("month_start")
    active_months = (
        filter_on_parsed_column(entries, "month_start", "month_start IS NOT NULL")
        .groupBy("instituicao", "month_start")
        .agg(*exprs(f"{NET} AS net"))
        .selectExpr(
            "*",
            f"coalesce(lead({month}) OVER ({month_window}) - {month} - 1, 0) AS quiet",
        )
    )
    gap_filled = active_months.selectExpr(
        "*", "explode(sequence(0, quiet)) AS later"
    ).selectExpr(
        "instituicao",
        "add_months(month_start, later) AS month_start",
        f"{to_money('IF(later = 0, net, 0)')} AS net",
    )
    rolling_window = f"OVER ({month_window} ROWS 2 PRECEDING)"
    return gap_filled.selectExpr(
        "*",
        f"{to_money(f'sum(net) OVER ({month_window})')} AS running_balance",
        f"CAST(net - lag(net) OVER ({month_window}) AS DECIMAL(28,2)) AS month_change",
        f"CAST(net - lag(net, 12) OVER ({month_window}) AS DECIMAL(28,2)) AS year_change",
        f"{safe_divide(f'sum(net) {rolling_window}', f'count(*) {rolling_window}')} AS average_3m",
    )


def daily_account_balances(entries: DataFrame) -> DataFrame:
    """Compute each account's daily cash flow, opening and closing balances, and drawdown."""
    day_window = "OVER (PARTITION BY instituicao, account_key ORDER BY data)"
    daily_flows = (
        filter_on_parsed_column(entries, "entry_date", "entry_date IS NOT NULL")
        .groupBy(
            "instituicao",
            *exprs(f"{account_key()} AS account_key", "entry_date AS data"),
        )
        .agg(*exprs(*CASH_FLOW))
    )
    return daily_flows.selectExpr(
        "*", f"{to_money(f'sum(net) {day_window}')} AS balance"
    ).selectExpr(
        "* EXCEPT (net, balance)",
        f"{to_money('balance - net')} AS opening_balance",
        "balance AS closing_balance",
        f"{to_money(f'greatest(max(balance) {day_window}, 0) - balance')} AS drawdown",
    )


def contributor_retention(entries: DataFrame) -> DataFrame:
    """Compute monthly contributor retention, with cohorts defined by first contribution month."""
    contributions = (
        entries.filter("signed_amount > 0 AND month_start IS NOT NULL")
        .groupBy(
            "instituicao",
            *exprs(f"{parse_id('id_pessoa')} AS contributor"),
            "month_start",
        )
        .agg(*exprs("sum(signed_amount) AS given"))
        .filter("contributor IS NOT NULL")
    )
    cohort_age = (
        f"{month_index('month_start')} - {month_index('cohort_month')} AS months_since"
    )
    cohorts = (
        contributions.selectExpr(
            "*",
            "min(month_start) OVER (PARTITION BY instituicao, contributor) AS cohort_month",
        )
        .groupBy("cohort_month", *exprs(cohort_age))
        .agg(*exprs("count(*) AS active_contributors", f"{total('given')} AS inflow"))
    )
    cohort_size = "first(active_contributors) OVER (PARTITION BY cohort_month ORDER BY months_since)"
    return cohorts.selectExpr(
        "cohort_month",
        "months_since",
        f"{cohort_size} AS cohort_size",
        "active_contributors",
        f"active_contributors / {cohort_size} AS retention",
        "inflow",
    )

"""Monthly inflow and outflow forecasts for every institution.

A single institution's ledger is too short and noisy to estimate seasonality, so it is estimated
across the network. Each forecast is the institution's level times the network's seasonal factor for
that month. The level is a median, which minimises absolute error and is robust to mistyped amounts.
"""

from datetime import date

from pyspark.sql import DataFrame

from ledgerloom.functions.money import INFLOW, OUTFLOW, to_money
from ledgerloom.functions.sql import exprs, literal, literals
from ledgerloom.functions.times import month_index
from ledgerloom.storage.scratch import stage

_FLOWS = ("inflow", "outflow")

# Number of trailing months of history used to estimate an institution's level.
_LEVEL_MONTHS = 12

# When estimating seasonality, cap each month at this multiple of the institution's mean.
_PEAK_FACTOR = 3

# Number of institutions at which the estimated seasonal effect is shrunk by half.
_SHRINKAGE_INSTITUTIONS = 25


def forecast_cash(
    entries: DataFrame, history_start: date, start: date, months: int
) -> DataFrame:
    """Return forecast and actual cash flows for `months` months from `start`.

    Only months from `history_start` (inclusive) to `start` (exclusive) are used for training.
    """
    n_train = (start.year - history_start.year) * 12 + start.month - history_start.month
    if n_train < 1 or months < 1:
        raise ValueError(
            "A forecast needs at least one month of history and one to forecast"
        )
    series = stage(
        _build_monthly_series(entries, history_start, n_train, n_train + months)
    )
    factors = _estimate_seasonal_factors(series, n_train)

    recent_months = range(max(0, n_train - _LEVEL_MONTHS), n_train)
    low = (len(recent_months) - 1) // 2
    high = len(recent_months) // 2
    adjusted = series.selectExpr(
        "*",
        *(
            f"sort_array(transform(array({literals(recent_months)}), "
            f"month -> {flow}[month] / {factors[flow]}[month % 12])) AS usual_{flow}"
            for flow in _FLOWS
        ),
    )
    horizon = adjusted.selectExpr(
        "*", f"explode(sequence({n_train}, {n_train + months - 1})) AS month"
    )
    return horizon.selectExpr(
        "instituicao",
        f"add_months({literal(history_start.replace(day=1))}, month) AS month_start",
        *(f"{flow}[month] AS actual_{flow}" for flow in _FLOWS),
        *(
            f"(usual_{flow}[{low}] + usual_{flow}[{high}]) / 2 * {factors[flow]}[month % 12] "
            f"AS forecast_{flow}"
            for flow in _FLOWS
        ),
    )


def _build_monthly_series(
    entries: DataFrame, start: date, n_train: int, n_months: int
) -> DataFrame:
    """Build zero-filled monthly inflow and outflow arrays for each institution with history."""
    month_sql = f"{month_index('month_start')} - {month_index(literal(start))} AS month"
    by_month = (
        entries.groupBy("instituicao", *exprs(month_sql))
        .agg(*exprs(f"struct({INFLOW} AS inflow, {OUTFLOW} AS outflow) AS flows"))
        .filter(f"month >= 0 AND month < {n_months}")
        .groupBy("instituicao")
        .agg(*exprs("map_from_entries(collect_list(struct(month, flows))) AS flows"))
        .filter(f"array_min(map_keys(flows)) < {n_train}")
    )
    return by_month.selectExpr(
        "instituicao",
        *(
            f"transform(sequence(0, {n_months - 1}), m -> {to_money(f'flows[m].{flow}')}) AS {flow}"
            for flow in _FLOWS
        ),
    )


def _estimate_seasonal_factors(series: DataFrame, n_train: int) -> dict[str, str]:
    """Return SQL for each flow's 12 positive seasonal factors, from the first month of history."""
    history = series.selectExpr(
        "*",
        *(
            f"{_PEAK_FACTOR} * aggregate(slice({flow}, 1, {n_train}), 0D, (sum, x) -> sum + x) "
            f"/ {n_train} AS peak_{flow}"
            for flow in _FLOWS
        ),
    ).selectExpr("*", f"explode(sequence(0, {n_train - 1})) AS month")
    capped_means = (
        f"avg(least({flow}[month], peak_{flow})) AS {flow}" for flow in _FLOWS
    )
    monthly_stats = (
        history.groupBy(*exprs("month % 12 AS season"))
        .agg(*exprs("count_if(month < 12) AS institutions", *capped_means))
        .collect()
    )

    def build_factors_sql(flow: str) -> str:
        factors = [1.0] * 12
        overall_mean = sum(row[flow] / len(monthly_stats) for row in monthly_stats)
        for row in monthly_stats:
            weight = row.institutions / (row.institutions + _SHRINKAGE_INSTITUTIONS)
            seasonal_effect = row[flow] / overall_mean - 1 if overall_mean else 0
            # Round to six decimals so that summation order across tasks can't change a forecast.
            factors[row.season] = max(round(1 + weight * seasonal_effect, 6), 1e-6)
        return f"array({literals(factors)})"

    return {flow: build_factors_sql(flow) for flow in _FLOWS}

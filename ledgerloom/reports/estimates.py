"""Approximate distinct counts and quantiles from mergeable, bounded-size sketches."""

from pyspark.sql import DataFrame

from ledgerloom.functions.parsing import parse_id
from ledgerloom.functions.sql import exprs
from ledgerloom.functions.text import present_or_null
from ledgerloom.operators.cleansing import fill_defaults
from ledgerloom.operators.entries import get_cash_movements
from ledgerloom.settings import SKETCH_BITS

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The KLL sketch is exact up to this many values; beyond that, its rank error is about 0.04%.
_QUANTILE_SKETCH_SIZE = 8192


def monthly_counterparty_sketches(entries: DataFrame) -> DataFrame:
    """Compute monthly entry counts and HLL sketches of distinct contributors and suppliers."""
    return entries.groupBy("month_start").agg(
        *exprs(
            "count(*) AS entries",
            f"hll_sketch_agg({parse_id('id_pessoa')}, {SKETCH_BITS}) AS contributors",
            f"hll_sketch_agg({present_or_null('fornecedor')}, {SKETCH_BITS}) AS suppliers",
        )
    )


def distinct_counterparties(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct counts per month, quarter, year and overall."""
    periods_expr = """stack(3,
        'month', month_start,
        'quarter', trunc(month_start, 'quarter'),
        'year', trunc(month_start, 'year')
    ) AS (grain, period_start)"""
    agg_exprs = (
        "coalesce(sum(entries), 0) AS entries",
        "hll_sketch_estimate(hll_union_agg(contributors)) AS contributors",
        "hll_sketch_estimate(hll_union_agg(suppliers)) AS suppliers",
    )
    dated = sketches.filter("month_start IS NOT NULL")
    by_period = (
        dated.selectExpr("*", periods_expr)
        .groupBy("grain", "period_start")
        .agg(*exprs(*agg_exprs))
    )
    return by_period.union(dated.selectExpr("'all'", "date(NULL)", *agg_exprs))


def amount_quantiles(entries: DataFrame) -> DataFrame:
    """Compute exact min/max and approximate quantiles of amounts per booked category and side.

    The sketch stores integer cents, so every estimate is an amount present in the data.
    """
    sketches = (
        get_cash_movements(fill_defaults(entries))
        .groupBy("codigo_categoria", "side")
        .agg(
            *exprs(
                "count(*) AS entries",
                "min(size) AS min_amount",
                "max(size) AS max_amount",
                f"kll_sketch_agg_bigint(bigint(size * 100), {_QUANTILE_SKETCH_SIZE}) AS cents",
            )
        )
    )
    quantile_exprs = (
        f"CAST(kll_sketch_get_quantile_bigint(cents, {quantile}D) * 0.01 AS DECIMAL(18,2)) AS {name}"
        for name, quantile in QUANTILES.items()
    )
    return sketches.selectExpr(
        "* EXCEPT (max_amount, cents)", *quantile_exprs, "max_amount"
    )

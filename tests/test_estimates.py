"""Check that approximate aggregates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

from ledgerloom.quality.queries import profile_ledger_columns
from ledgerloom.reports.estimates import QUANTILES
from ledgerloom.reports.queries import (
    approx_amount_quantiles,
    approx_distinct_counterparties,
)
from tests.support import rows, run_reference_sql


def assert_close(estimate, expected):
    assert abs(estimate - expected) <= (max(2, 0.05 * expected) if expected else 0)


def test_distinct_counterparties(spark, data_dir):
    exact_rows = run_reference_sql(
        data_dir, approx_distinct_counterparties, "exact_distinct_counterparties"
    )
    approx_rows = rows(approx_distinct_counterparties(spark, data_dir))
    for estimate, expected in zip(approx_rows, exact_rows, strict=True):
        assert estimate[:3] == expected[:3]
        assert_close(estimate[3], expected[3])
        assert_close(estimate[4], expected[4])


def test_amount_quantiles(spark, data_dir):
    exact_rows = run_reference_sql(
        data_dir, approx_amount_quantiles, "sorted_sizes_per_category"
    )
    approx_rows = rows(approx_amount_quantiles(spark, data_dir))
    for row, (*key, amounts) in zip(approx_rows, exact_rows, strict=True):
        *group, count, min_amount, p50, p90, p99, max_amount = row
        assert (group, count, min_amount, max_amount) == (
            key,
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for estimate, quantile in zip((p50, p90, p99), QUANTILES.values()):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_column_profile(spark, data_dir):
    exact_rows = run_reference_sql(
        data_dir, profile_ledger_columns, "exact_column_profile"
    )
    for estimate, expected in zip(
        rows(profile_ledger_columns(spark, data_dir)), exact_rows, strict=True
    ):
        assert estimate[:-1] == expected[:-1]
        assert_close(estimate[-1], expected[-1])

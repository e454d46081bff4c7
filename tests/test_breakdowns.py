"""Tests for the dashboard cube with null keys, duplicates and unparseable values."""

from ledgerloom.ledger import NOT_PROVIDED
from ledgerloom.operators.entries import add_typed_columns
from ledgerloom.reports.breakdowns import dashboard_cube
from tests.support import ledger, rows


def test_cube_distinguishes_null_keys_from_totals_and_counts_distinct_suppliers(spark):
    payment = {
        "row_no": 1,
        "data_lancamento": "5/1/2025",
        "forma_pagamento": "PIX",
        "valor": "-10",
    }
    # The malformed values are synthetic.
    entries_df = ledger(
        spark,
        payment | {"fornecedor": "Alfa"},
        payment | {"fornecedor": "Alfa"},
        payment | {"fornecedor": "nan", "valor": "3"},
        payment | {"fornecedor": " ", "valor": "ten", "data_lancamento": "31/2/2025"},
        {
            "instituicao": None,
            "fornecedor": "Alfa",
            "forma_pagamento": "",
            "valor": "5",
        },
        {"instituicao": None},
    )
    cube_df = dashboard_cube(add_typed_columns(entries_df))
    group_keys = ["rolled_up", "instituicao", "month(month_start)", "forma_pagamento"]
    assert rows(
        cube_df, *group_keys, "entries", "inflow", "outflow", "net", "suppliers"
    ) == [
        (0, "A", 1, "PIX", 3, 3, 20, -17, 1),
        (0, "A", None, "PIX", 1, 0, 0, 0, 1),
        (0, None, None, NOT_PROVIDED, 2, 5, 0, 5, 1),
        (1, "A", 1, None, 3, 3, 20, -17, 1),
        (1, "A", None, None, 1, 0, 0, 0, 1),
        (1, None, None, None, 2, 5, 0, 5, 1),
        (2, "A", None, "PIX", 4, 3, 20, -17, 2),
        (2, None, None, NOT_PROVIDED, 2, 5, 0, 5, 1),
        (3, "A", None, None, 4, 3, 20, -17, 2),
        (3, None, None, None, 2, 5, 0, 5, 1),
        (4, None, 1, "PIX", 3, 3, 20, -17, 1),
        (4, None, None, NOT_PROVIDED, 2, 5, 0, 5, 1),
        (4, None, None, "PIX", 1, 0, 0, 0, 1),
        (5, None, 1, None, 3, 3, 20, -17, 1),
        (5, None, None, None, 3, 5, 0, 5, 2),
        (6, None, None, NOT_PROVIDED, 2, 5, 0, 5, 1),
        (6, None, None, "PIX", 4, 3, 20, -17, 2),
        (7, None, None, None, 6, 8, 20, -12, 2),
    ]


def test_cube_has_no_grand_total_for_empty_ledger(spark):
    assert rows(dashboard_cube(add_typed_columns(ledger(spark)))) == []

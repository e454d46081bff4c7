"""Cash flow by cost center, payment method and supplier, and the dashboard cube."""

from pyspark.sql import DataFrame

from ledgerloom.functions.money import CASH_FLOW, NET, to_money, safe_divide, total
from ledgerloom.functions.sql import exprs, with_sql_columns
from ledgerloom.functions.text import fill_missing, is_present
from ledgerloom.operators.cleansing import fill_defaults
from ledgerloom.operators.entries import payments
from ledgerloom.operators.hierarchy import with_subtree_sums
from ledgerloom.operators.joins import with_group_totals

# Dashboard cube dimensions, mapped to the bit each sets in `rolled_up` when it is rolled up.
_CUBE_GROUPING_BITS = {"instituicao": 4, "month_start": 2, "forma_pagamento": 1}


def by_cost_center(entries: DataFrame) -> DataFrame:
    """Compute each cost center's cash flow and its share of the institution's outflow."""
    center_totals = (
        fill_defaults(entries)
        .groupBy("instituicao", "centro_custo")
        .agg(*exprs("count(*) AS entries", *CASH_FLOW))
    )
    with_totals = with_group_totals(
        center_totals,
        ["instituicao"],
        ["sum(outflow) AS spent"],
        spread_by="centro_custo",
    )
    return with_totals.selectExpr(
        "* EXCEPT (spent)", f"{safe_divide('outflow', 'spent')} AS outflow_share"
    )


def cost_center_rollup(entries: DataFrame, cost_centers: DataFrame) -> DataFrame:
    """Compute each registered cost center's own cash flow and its subtree totals.

    Entries join to cost centers by institution and name. If several centers match, the entries
    are assigned to the one with the lowest ID.
    """
    join_keys = ["instituicao", "centro_custo"]
    totals = entries.groupBy(join_keys).agg(*exprs("count(*) AS entries", *CASH_FLOW))
    center_ids = (
        cost_centers.filter(is_present("centro_custo"))
        .groupBy(join_keys)
        .agg(*exprs("min(cost_center_id) AS cost_center_id"))
    )
    nodes = cost_centers.join(
        totals.join(center_ids, join_keys), "cost_center_id", "left"
    ).selectExpr(
        "cost_center_id AS id",
        "parent_id AS parent",
        "1L AS centers",
        "coalesce(entries, 0) AS entries",
        "CAST(coalesce(inflow, 0) AS DECIMAL(38,2)) AS inflow",
        "CAST(coalesce(outflow, 0) AS DECIMAL(38,2)) AS outflow",
    )
    return with_subtree_sums(
        nodes, ["centers", "entries", "inflow", "outflow"]
    ).selectExpr(
        "id AS cost_center_id",
        "entries AS own_entries",
        f"{to_money('inflow - outflow')} AS own_net",
        "subtree_centers",
        "subtree_entries",
        f"{to_money('subtree_inflow')} AS subtree_inflow",
        f"{to_money('subtree_outflow')} AS subtree_outflow",
    )


def by_payment_method(entries: DataFrame) -> DataFrame:
    """Compute the count, total and average of signed amounts per payment method and entry type."""
    method_totals = (
        fill_defaults(entries)
        .groupBy("forma_pagamento", *exprs("tipo AS tipo_lancamento"))
        .agg(
            *exprs(
                "count(*) AS entries",
                "count(signed_amount) AS valued_entries",
                f"{NET} AS total",
            )
        )
    )
    return method_totals.selectExpr(
        "*", f"{safe_divide('total', 'valued_entries')} AS average"
    )


def supplier_spend(entries: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each institution's top suppliers by outflow; ties share a rank and are all included.

    The institution total is included in the ranking as a subtotal row that sorts first. Each task
    drops rows outside its top N before the shuffle, so institutions with many suppliers don't
    cause skew.
    """
    spend = (
        payments(fill_defaults(entries))
        .groupingSets(
            [["instituicao", "fornecedor"], ["instituicao"]],
            "instituicao",
            "fornecedor",
        )
        .agg(*exprs("count(*) AS payments", f"{total('size')} AS outflow"))
    )
    rank_window = (
        "PARTITION BY instituicao ORDER BY fornecedor IS NOT NULL, outflow DESC"
    )
    top_ranked = spend.selectExpr("*", f"rank() OVER ({rank_window}) AS place").filter(
        f"place <= {top_n + 1}"
    )
    return top_ranked.selectExpr(
        "instituicao",
        "fornecedor",
        "place - 1 AS spend_rank",
        "payments",
        "outflow",
        f"{safe_divide('outflow', 'max(outflow) OVER (PARTITION BY instituicao)')} AS outflow_share",
    ).filter("spend_rank > 0")


def _explode_grouping_sets(entries: DataFrame, column: str) -> DataFrame:
    """Select the cube dimensions and `column`, and explode each row into all eight grouping sets."""
    exploded = entries.selectExpr(
        *_CUBE_GROUPING_BITS, column, "explode(sequence(0, 7)) AS rolled_up"
    )
    dim_exprs = {
        dim: f"IF(rolled_up & {bit} = 0, {dim}, NULL)"
        for dim, bit in _CUBE_GROUPING_BITS.items()
    }
    return with_sql_columns(exploded, **dim_exprs)


def dashboard_cube(entries: DataFrame) -> DataFrame:
    """Build a cube of cash flow and exact supplier counts by institution, month and payment method.

    `rolled_up` is a bitmask of the rolled-up dimensions: 4 = institution, 2 = month, 1 = method.
    """
    filled = with_sql_columns(entries, forma_pagamento=fill_missing("forma_pagamento"))
    # A single `cube` would shuffle partial sums for every supplier, and two would need an extra
    # shuffle to join. Instead, union amounts and distinct suppliers and aggregate them once.
    amounts = _explode_grouping_sets(filled, "signed_amount")
    suppliers = _explode_grouping_sets(
        filled.filter(is_present("fornecedor")), "fornecedor"
    ).distinct()
    combined = amounts.unionByName(suppliers, allowMissingColumns=True)
    return combined.groupBy("rolled_up", *_CUBE_GROUPING_BITS).agg(
        *exprs(
            "count_if(fornecedor IS NULL) AS entries",
            *CASH_FLOW,
            "count(fornecedor) AS suppliers",
        )
    )

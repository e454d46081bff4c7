"""Cash flow by category, and the direct and indirect cash-flow statements."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerloom.functions.labels import truncate_category_code
from ledgerloom.functions.money import CASH_FLOW, CASH_FLOW_TOTALS, to_money, total
from ledgerloom.functions.sql import exprs, struct_of
from ledgerloom.functions.text import fill_missing
from ledgerloom.model.dimensions import CATEGORY
from ledgerloom.operators.joins import with_group_totals

_TOTALS = ("sum(entries) AS entries", *CASH_FLOW_TOTALS)
_LEVELS = ["nivel_1", "nivel_2", "nivel_3"]


def _aggregate_by_star_category(
    entries: DataFrame, group_exprs: Sequence[str]
) -> DataFrame:
    """Aggregate cash flow per group and item, with the category the star schema assigns the item.

    A single scan pre-aggregates the entries by group, item and booked category, tracking the first
    row number of each. Each item's first-seen category is then selected from the aggregated rows.
    """
    flows = entries.groupBy(
        *exprs(*group_exprs, f"{CATEGORY.member} AS codigo_item"),
        "codigo_categoria",
        "categoria",
    ).agg(*exprs("count(*) AS entries", *CASH_FLOW, "min(row_no) AS first_row"))
    category_struct = struct_of(
        {
            "codigo_categoria": fill_missing("codigo_categoria"),
            "descricao_categoria": fill_missing("categoria"),
        }
    )
    first_category = f"min_by({category_struct}, first_row) AS filed"
    categorized = with_group_totals(
        flows, ["codigo_item"], [first_category], spread_by="first_row"
    )
    return categorized.selectExpr(
        "* EXCEPT (codigo_categoria, categoria, first_row, filed)", "filed.*"
    )


def monthly_cash_flow(entries: DataFrame) -> DataFrame:
    """Compute inflow, outflow and net per month and category, across all institutions."""
    return (
        _aggregate_by_star_category(entries, ["month_start"])
        .groupBy("month_start", "codigo_categoria", "descricao_categoria")
        .agg(*exprs(*_TOTALS))
    )


def statement_direct(entries: DataFrame) -> DataFrame:
    """Total receipts less payments per institution and year, with three category subtotal levels."""
    with_levels = _aggregate_by_star_category(
        entries, ["instituicao", "year(entry_date) AS ano"]
    ).selectExpr(
        "*",
        *(
            f"{truncate_category_code('codigo_categoria', depth)} AS {level}"
            for depth, level in enumerate(_LEVELS, 1)
        ),
    )
    group_keys = ["instituicao", "ano"]
    grouping_sets = [group_keys + _LEVELS[:depth] for depth in range(len(_LEVELS) + 1)]
    lines = with_levels.groupingSets(grouping_sets, *group_keys, *_LEVELS).agg(
        *exprs(f"{len(_LEVELS)} - bit_count(grouping_id()) AS depth", *_TOTALS)
    )
    return lines.select(
        *group_keys, "depth", *_LEVELS, "entries", "inflow", "outflow", "net"
    )


def statement_indirect(
    entries: DataFrame, adjustments: DataFrame | None = None
) -> DataFrame:
    """Reconcile the accrual result to net cash per institution and quarter.

    A cash ledger contains no accruals, so non-cash entries come from `adjustments`. If it is
    omitted, the accrual result equals operating cash.
    """

    def build_quarter_keys(date_col: str) -> list[str]:
        return [
            "instituicao",
            f"year({date_col}) AS ano",
            f"quarter({date_col}) AS trimestre",
        ]

    lines = _aggregate_by_star_category(
        entries, build_quarter_keys("entry_date")
    ).selectExpr(
        "instituicao",
        "ano",
        "trimestre",
        f"""CASE {truncate_category_code("codigo_categoria", 1)}
            WHEN '1' THEN 'operating_cash' WHEN '2' THEN 'operating_cash'
            WHEN '3' THEN 'project_cash' ELSE 'other_cash' END AS line""",
        "net",
    )
    if adjustments is not None:
        accruals = adjustments.select(
            "adjustment_id", "instituicao", "accrued_on", "amount"
        )
        reversals = accruals.distinct().selectExpr(
            *build_quarter_keys("accrued_on"),
            "'non_cash_reversal' AS line",
            "-amount AS net",
        )
        lines = lines.unionByName(reversals)

    line_names = ("non_cash_reversal", "operating_cash", "project_cash", "other_cash")
    agg_exprs = (
        total(f"IF(line = '{name}', net, 0)") + f" AS {name}" for name in line_names
    )
    return (
        lines.groupBy("instituicao", "ano", "trimestre")
        .agg(*exprs(*agg_exprs))
        .selectExpr(
            "instituicao",
            "ano",
            "trimestre",
            f"{to_money('operating_cash - non_cash_reversal')} AS accrual_result",
            *line_names,
            f"{to_money('operating_cash + project_cash + other_cash')} AS net_cash",
        )
    )

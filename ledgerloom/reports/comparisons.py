"""Monthly cash-flow comparisons across institutions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from ledgerloom.functions.money import CASH_FLOW, safe_divide, total
from ledgerloom.functions.sql import exprs, literal, literals
from ledgerloom.operators.ordering import with_group_rank
from ledgerloom.operators.rules import RuleSet

# Institution types to pivot into their own columns, keyed by column prefix.
TYPE_COLUMNS = {"igreja": "Igreja", "junta": "Junta Missionária"}


def _aggregate_monthly(entries: DataFrame) -> DataFrame:
    return entries.groupBy("month_start", "instituicao").agg(*exprs(*CASH_FLOW))


def compare_institutions(entries: DataFrame) -> DataFrame:
    """Compute each institution's monthly cash flow, share of the network total and rank by net."""
    monthly = _aggregate_monthly(entries)
    network_totals = {"all_inflow": "inflow", "all_outflow": "outflow"}
    ranked = with_group_rank(
        monthly,
        ["month_start"],
        "net",
        unique="instituicao",
        name="net_rank",
        totals=network_totals,
    )
    return ranked.selectExpr(
        *monthly.columns,
        f"{safe_divide('inflow', 'all_inflow')} AS inflow_share",
        f"{safe_divide('outflow', 'all_outflow')} AS outflow_share",
        "net_rank",
    )


def compare_institution_types(
    entries: DataFrame, rules: RuleSet, types: Mapping[str, str] = TYPE_COLUMNS
) -> DataFrame:
    """Pivot monthly inflow, outflow and net by institution type, with other types in `outros_*`."""
    conditions = {
        prefix: f"rule.class_name = {literal(name)}" for prefix, name in types.items()
    }
    conditions["outros"] = f"rule.class_name NOT IN ({literals(types.values())})"
    agg_exprs = (
        f"{total(f'IF({condition}, {measure}, 0)')} AS {prefix}_{measure}"
        for prefix, condition in conditions.items()
        for measure in ("inflow", "outflow", "net")
    )
    classified = rules.classify(
        _aggregate_monthly(entries), "instituicao", "instituicao"
    )
    return classified.groupBy("month_start").agg(*exprs(*agg_exprs))

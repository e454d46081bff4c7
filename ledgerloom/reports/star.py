"""Reports that query the star schema directly.

The fact table is aggregated by its integer surrogate keys before it is joined to the dimensions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.sql import exprs
from ledgerloom.model.star import Star
from ledgerloom.operators.cleansing import fill_defaults
from ledgerloom.operators.selection import top_rows


def top_suppliers(star: Star, limit: int = 10) -> DataFrame:
    """Return the top suppliers by total amount as exported, regardless of entry type."""
    totals = star.fact.groupBy("sk_fornecedor").agg(F.expr("sum(valor) AS total_gasto"))
    joined = totals.join(star.dimensions["dim_fornecedor"], "sk_fornecedor")
    sort_keys = [F.desc("total_gasto"), "fornecedor"]
    return top_rows(joined.select("fornecedor", "total_gasto"), sort_keys, limit)


def entries_per_institution(star: Star) -> DataFrame:
    """Count fact rows per institution."""
    counts = star.fact.groupBy("sk_instituicao").count()
    joined = counts.join(star.dimensions["dim_instituicao"], "sk_instituicao")
    return joined.selectExpr(
        "instituicao AS nome_instituicao", "count AS total_movimentos"
    )


def activity_by_type(star: Star) -> DataFrame:
    """Count entries, distinct suppliers and accounts, and sum amounts per institution and type."""
    activity = star.fact.groupBy("sk_instituicao", "sk_tipo_lancamento").agg(
        *exprs(
            "count(*) AS entries",
            "count_if(sk_tempo IS NULL) AS undated",
            "count(DISTINCT sk_fornecedor) AS suppliers",
            "count(DISTINCT sk_conta) AS accounts",
            "sum(valor) AS total_valor",
        )
    )
    return (
        activity.join(star.dimensions["dim_tipo_lancamento"], "sk_tipo_lancamento")
        .join(star.dimensions["dim_instituicao"], "sk_instituicao")
        .select("instituicao", "tipo_lancamento", *activity.columns)
    )


def preview_entries(entries: DataFrame, limit: int = 100) -> DataFrame:
    """Return the most recent entries with their labels, sorting null dates last."""
    preview = fill_defaults(entries).selectExpr(
        "row_no",
        "entry_time AS data",
        "instituicao",
        "tipo AS tipo_lancamento",
        "conta",
        "fornecedor",
        "amount AS valor",
    )
    return top_rows(preview, [F.desc("data"), "row_no"], limit)

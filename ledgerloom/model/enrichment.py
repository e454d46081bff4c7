"""Derived dimension attributes, computed once per member rather than per ledger entry."""

from datetime import datetime

from pyspark.sql import DataFrame

from ledgerloom.functions.labels import (
    extract_account_part,
    truncate_category_code,
    normalized_name,
)
from ledgerloom.functions.parsing import entry_sign
from ledgerloom.functions.sql import literal
from ledgerloom.functions.text import fill_missing, is_present
from ledgerloom.ledger import ONE_OFF_ENTRY, OTHER
from ledgerloom.operators.hierarchy import compute_node_levels
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.rules import RuleSet


def enrich_institution(dim: DataFrame, rules: RuleSet, run_time: datetime) -> DataFrame:
    """Add the institution's type, normalised name and registration timestamp."""
    return rules.classify(dim, "instituicao", "instituicao").selectExpr(
        "sk_instituicao",
        "instituicao AS nome_instituicao",
        f"{normalized_name('instituicao')} AS nome_instituicao_normalizado",
        "rule.class_name AS tipo_instituicao",
        f"{literal(run_time)} AS data_cadastro",
    )


def enrich_entry_type(dim: DataFrame) -> DataFrame:
    """Add the entry type's sign and description."""
    with_sign = dim.selectExpr(
        "sk_tipo_lancamento",
        "tipo_lancamento AS tipo",
        f"{entry_sign('tipo_lancamento')} AS sinal",
    )
    return with_sign.selectExpr(
        "*",
        """CASE sinal WHEN 1 THEN 'Entrada de caixa' WHEN -1 THEN 'Saída de caixa'
           ELSE 'Tipo sem sinal definido' END AS descricao""",
    )


def category_hierarchy(dim: DataFrame) -> DataFrame:
    """Add the three levels of the category code and derive the category type from the first."""
    with_levels = dim.selectExpr(
        "sk_categoria",
        "codigo_categoria AS classificacao_categoria",
        "descricao_categoria AS nome_categoria",
        "descricao_item AS nome_item",
        "codigo_item AS classificacao_item",
        *(
            f"{truncate_category_code('codigo_categoria', depth)} AS nivel_{depth}"
            for depth in (1, 2, 3)
        ),
    )
    return with_levels.selectExpr(
        "*",
        f"""CASE nivel_1 WHEN '1' THEN 'Receita' WHEN '2' THEN 'Despesa' WHEN '3' THEN 'Projetos'
            ELSE {literal(OTHER)} END AS tipo_categoria""",
    )


def enrich_account(dim: DataFrame, rules: RuleSet) -> DataFrame:
    """Parse the label into bank, account type and number. Cash accounts have none of these."""
    parsed = dim.selectExpr(
        "sk_conta",
        "conta AS nome_conta",
        f"{extract_account_part('conta', 'bank')} AS banco",
        f"{extract_account_part('conta', 'code')} AS codigo_tipo",
        f"{extract_account_part('conta', 'number')} AS numero_conta",
    )
    return rules.classify(parsed, "codigo_tipo", "tipo_conta").selectExpr(
        "* EXCEPT (numero_conta, rule)", "rule.class_name AS tipo_conta", "numero_conta"
    )


def enrich_payment_method(dim: DataFrame, rules: RuleSet) -> DataFrame:
    """Add the payment method's category, electronic flag and display order."""
    return rules.classify(dim, "forma_pagamento", "forma_pagamento").selectExpr(
        "sk_forma_pagamento",
        "forma_pagamento",
        "rule.class_name AS categoria_forma",
        "rule.eh_eletronico",
        "rule.ordem_exibicao",
    )


def enrich_origin(dim: DataFrame, rules: RuleSet) -> DataFrame:
    """Add the origin's type: payable, receivable, contribution plan or one-off entry."""
    return rules.classify(
        dim, "nome_origem", "origem", fallback=ONE_OFF_ENTRY
    ).selectExpr("* EXCEPT (rule)", "rule.class_name AS tipo_origem", "true AS ativo")


def enrich_cost_center(dim: DataFrame, rules: RuleSet) -> DataFrame:
    """Add the type of each cost centre named in the ledger."""
    return rules.classify(dim, "centro_custo", "centro_custo").selectExpr(
        "sk_centro_custo",
        "centro_custo AS nome_centro_custo",
        "rule.class_name AS tipo_centro_custo",
        "true AS ativo",
    )


def enrich_cost_center_register(
    cost_centers: DataFrame, ledger: DataFrame, rules: RuleSet
) -> DataFrame:
    """Add the type, hierarchy level, root id and in-use flag to each registered cost centre."""
    levels = compute_node_levels(
        cost_centers.selectExpr("cost_center_id AS id", "parent_id AS parent")
    )
    in_use = (
        ledger.filter(is_present("centro_custo"))
        .select("instituicao", "centro_custo")
        .distinct()
    )
    with_usage = lookup_join(
        cost_centers,
        in_use.selectExpr("*", "true AS in_use"),
        ["instituicao", "centro_custo"],
        spread_by="cost_center_id",
    )
    with_levels = with_usage.join(
        levels.withColumnRenamed("id", "cost_center_id"), "cost_center_id"
    )
    return rules.classify(
        with_levels, fill_missing("centro_custo"), "centro_custo"
    ).selectExpr(
        "cost_center_id",
        "instituicao",
        f"{fill_missing('centro_custo')} AS nome_centro_custo",
        "rule.class_name AS tipo_centro_custo",
        "CAST(level AS INT) AS nivel",
        "top AS top_id",
        "in_use IS NOT NULL AS ativo",
    )

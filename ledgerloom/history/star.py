"""Incremental loading of the wide star schema, with stable surrogate keys.

The dimensions cover every snapshot ever loaded: accounts as SCD Type 2, the others as SCD Type 1.
The fact table holds each institution's latest snapshot. All tables are updated in one commit.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.errors import LedgerError
from ledgerloom.functions.labels import format_cnpj, format_cpf, classify_tax_number
from ledgerloom.functions.sql import literal
from ledgerloom.functions.text import fill_missing
from ledgerloom.history import accounts, current
from ledgerloom.history.current import Scd1Dimension
from ledgerloom.history.snapshots import (
    BUCKETS,
    SNAPSHOT_KEYS,
    deduplicate_snapshot_lines,
    update_latest_snapshots,
)
from ledgerloom.ledger import LEDGER_COLUMNS, UNALLOCATED
from ledgerloom.model import enrichment
from ledgerloom.model.star import FACT_TABLE, Star, key_of
from ledgerloom.operators.entries import add_typed_columns
from ledgerloom.operators.hierarchy import compute_node_levels
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.rules import RuleSet
from ledgerloom.operators.selection import first_per_key
from ledgerloom.quality.star_checks import check_references
from ledgerloom.session import run_concurrently
from ledgerloom.storage.scratch import estimate_memory_size, scratch_scope, stage
from ledgerloom.storage.versions import Version

_ACCOUNTS = "dim_conta"


def _define_label_dimension(source_column: str, target_column: str) -> Scd1Dimension:
    return Scd1Dimension(
        (source_column,),
        fill_missing(source_column),
        (f"{fill_missing(source_column)} AS {target_column}",),
    )


_SCD1_DIMENSIONS = {
    "dim_instituicao": Scd1Dimension((), "instituicao", ("instituicao AS nome",)),
    "dim_tipo_lancamento": _define_label_dimension("tipo", "tipo_lancamento"),
    "dim_categoria": current.CATEGORIES,
    "dim_forma_pagamento": _define_label_dimension(
        "forma_pagamento", "forma_pagamento"
    ),
    "dim_origem": _define_label_dimension("origem", "nome_origem"),
    "dim_pessoa": current.PERSONS,
    "dim_fornecedor": current.SUPPLIERS,
    "dim_centro_custo": Scd1Dimension(
        ("centro_custo",),
        f"to_json(array(instituicao, {fill_missing('centro_custo')}))",
        (
            "instituicao AS instituicao_centro",
            f"{fill_missing('centro_custo')} AS centro_custo",
        ),
    ),
}


def get_cost_center_levels(cost_centers: DataFrame) -> DataFrame:
    """Return `nivel` per institution and cost center name; duplicate names use the lowest ID."""
    levels = compute_node_levels(
        cost_centers.selectExpr("cost_center_id AS id", "parent_id AS parent")
    )
    # The default member represents unallocated entries, even if a cost center has the same name.
    named_centers = cost_centers.filter(
        f"{fill_missing('centro_custo')} <> {literal(UNALLOCATED)}"
    ).selectExpr(
        "instituicao AS instituicao_centro", "centro_custo", "cost_center_id AS id"
    )
    unique_centers = first_per_key(
        named_centers, ["instituicao_centro", "centro_custo"], ["id"]
    )
    return unique_centers.join(
        levels.selectExpr("id", "int(level) AS nivel"), "id"
    ).drop("id")


def load_star(
    rows: DataFrame, levels: DataFrame, rules: RuleSet, path: str, run_time: datetime
) -> None:
    """Merge snapshot rows into the star schema at `path`.

    `levels` is the output of `get_cost_center_levels`. Members keep their surrogate keys and are
    never deleted. Fact buckets are rewritten only for institutions whose latest snapshot is in
    `rows`. Reruns leave keys and fact rows unchanged. Any failure, including a referential
    integrity violation, leaves the previous version intact.
    """
    store = Version(rows.sparkSession, path)
    with scratch_scope(store.spark):
        latest_snapshots = update_latest_snapshots(store, rows)
        merges = {
            name: partial(
                current.merge_members,
                store,
                f"{name}_",
                rows,
                dimension,
                latest_snapshots,
            )
            for name, dimension in _SCD1_DIMENSIONS.items()
        }
        merges[_ACCOUNTS] = partial(accounts.merge_versions, store, rows)
        members = run_concurrently(store.spark, merges)
        lines = deduplicate_snapshot_lines(
            rows.join(latest_snapshots, SNAPSHOT_KEYS, "left_semi"), LEDGER_COLUMNS
        )

        def write_dimension(name: str) -> DataFrame:
            return store.replace(
                name,
                _build_dimension_table(name, members[name], levels, rules, run_time),
            )

        writes = {name: partial(write_dimension, name) for name in members}
        tables = run_concurrently(
            store.spark,
            {
                FACT_TABLE: lambda: stage(
                    _build_fact_table(stage(lines), members, store)
                ),
                **writes,
            },
        )
        facts = tables.pop(FACT_TABLE)
        if (
            not check_references(Star(tables, facts))
            .filter("status = 'FAIL'")
            .isEmpty()
        ):
            raise LedgerError("A fact key has no member; the star was left as it was")

        def select_latest_facts(combined: DataFrame) -> DataFrame:
            latest_facts = combined.join(latest_snapshots, SNAPSHOT_KEYS, "left_semi")
            return latest_facts.dropDuplicates(["instituicao", "line_no"])

        store.merge_buckets(
            FACT_TABLE, facts, "instituicao", BUCKETS, select_latest_facts
        )
    store.commit()


def read_star(spark: SparkSession, path: str) -> Star:
    """Read the star schema written by `load_star`."""
    store = Version(spark, path)
    dimensions = {name: store.read(name) for name in (*_SCD1_DIMENSIONS, _ACCOUNTS)}
    sizes = {
        name: estimate_memory_size(spark, *store.folders(name)) for name in dimensions
    }
    return Star(dimensions, store.read(FACT_TABLE).drop("instituicao"), sizes=sizes)


def _build_fact_table(
    lines: DataFrame, members: dict[str, DataFrame], store: Version
) -> DataFrame:
    """Build fact rows with surrogate keys. Undated entries use their account's latest version."""
    with_natural_keys = add_typed_columns(lines).selectExpr(
        "*",
        *(
            f"{dimension.member} AS {name}_member"
            for name, dimension in _SCD1_DIMENSIONS.items()
        ),
    )
    facts = accounts.lookup_as_of(
        with_natural_keys,
        members[_ACCOUNTS],
        "coalesce(entry_date, DATE '9999-12-31')",
        "line_no",
    )
    for name in _SCD1_DIMENSIONS:
        join_key = f"{name}_member"
        key_lookup = members[name].selectExpr(
            f"member AS {join_key}", f"sk AS {key_of(name)}"
        )
        size = estimate_memory_size(
            store.spark, *store.folders(f"{name}_{current.MEMBERS}")
        )
        facts = lookup_join(
            facts,
            key_lookup,
            [join_key],
            spread_by="line_no",
            counted_in=with_natural_keys,
            size=size,
        )
    return facts.selectExpr(
        *SNAPSHOT_KEYS,
        "line_no",
        *map(key_of, members),
        "entry_date AS data",
        "signed_amount AS valor",
        "id_lancamento",
        "numero_documento",
        "historico",
    )


def _build_dimension_table(
    name: str, members: DataFrame, levels: DataFrame, rules: RuleSet, run_time: datetime
) -> DataFrame:
    """Build a dimension table by enriching its members with derived attributes."""
    key = key_of(name)
    if name != _ACCOUNTS:
        members = current.as_dimension(members).withColumnRenamed("sk", key)

    def join_member_columns(enriched: DataFrame, *columns: str) -> DataFrame:
        return enriched.join(members.select(key, *columns), key)

    match name:
        case "dim_instituicao":
            institutions = members.withColumnRenamed("nome", "instituicao")
            return enrichment.enrich_institution(institutions, rules, run_time)
        case "dim_tipo_lancamento":
            return enrichment.enrich_entry_type(members)
        case "dim_categoria":
            return join_member_columns(enrichment.category_hierarchy(members), "ativo")
        case "dim_conta":
            account_versions = members.withColumnRenamed("nome_conta", "conta")
            enriched = enrichment.enrich_account(account_versions, rules)
            return join_member_columns(enriched, "valido_de", "valido_ate", "ativo")
        case "dim_forma_pagamento":
            return enrichment.enrich_payment_method(members, rules)
        case "dim_origem":
            enriched = enrichment.enrich_origin(
                members.select(key, "nome_origem"), rules
            )
            return join_member_columns(enriched.drop("ativo"), "ativo")
        case "dim_pessoa":
            cpf = f"{format_cpf('documento')} AS cpf"
            person_columns = ("member_id AS id_pessoa", "nome AS nome_pessoa")
            return members.selectExpr(key, *person_columns, cpf, "ativo")
        case "dim_fornecedor":
            return members.selectExpr(
                key,
                "member_id AS id_fornecedor",
                "nome AS nome_fornecedor",
                f"coalesce({format_cpf('documento')}, {format_cnpj('documento')}) AS cpf_cnpj",
                f"{classify_tax_number('documento')} AS tipo_documento",
                "ativo",
            )
    members = members.join(levels, ["instituicao_centro", "centro_custo"], "left")
    enriched = enrichment.enrich_cost_center(members, rules).drop("ativo")
    return join_member_columns(enriched, "instituicao_centro", "nivel", "ativo")

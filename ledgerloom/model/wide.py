"""Wide star schema: nine enriched dimensions and a fact with signed amounts and bookkeeping details."""

from datetime import datetime

from pyspark.sql import DataFrame

from ledgerloom.functions.parsing import parse_date, parse_id, parse_time
from ledgerloom.functions.sql import let, literal, with_sql_columns
from ledgerloom.functions.text import present_or_null
from ledgerloom.ledger import MIN_VALID_FROM, DETAIL_COLUMNS, LEDGER_COLUMNS
from ledgerloom.model import dimensions as dims
from ledgerloom.model import enrichment
from ledgerloom.model.members import DimensionMembers
from ledgerloom.model.star import Star
from ledgerloom.operators.entries import add_typed_columns
from ledgerloom.operators.rules import RuleSet

# Parsers for the fact's entry numbers and its memo, review, audit, payment-slip and cheque columns.
_NUMBER_PARSERS = {"numero_lancamento": parse_id, "id_lancamento": parse_id}
_DETAIL_PARSERS = {
    "numero_documento": present_or_null,
    "historico": present_or_null,
    "observacao": present_or_null,
    "conferido": present_or_null,
    "conferido_por": present_or_null,
    "data_conferencia": parse_date,
    "id_pessoa_realizou_lancamento": parse_id,
    "pessoa_realizou_lancamento": present_or_null,
    "data_criacao": parse_time,
    "id_pessoa_ultima_alteracao": parse_id,
    "pessoa_ultima_alteracao": present_or_null,
    "data_ultima_alteracao": parse_time,
    "sequencial_remessa_boleto": parse_id,
    "data_vencimento_boleto": parse_date,
    "observacao_cheque": present_or_null,
    "numero_cheque": present_or_null,
    "agencia_cheque": present_or_null,
    "conta_cheque": present_or_null,
}

# Slowly changing dimension (SCD) columns. A single ledger is a snapshot, so every member is active
# and every account is in its first version; `ledgerloom.history` tracks changes across exports.
_CURRENT_STATE_EXPRS = {
    dims.CATEGORY: ("true AS ativo",),
    dims.ACCOUNT: (
        f"{literal(MIN_VALID_FROM)} AS valido_de",
        "date(NULL) AS valido_ate",
        "true AS ativo",
    ),
}


def build_wide_star(silver: DataFrame, rules: RuleSet, run_time: datetime) -> Star:
    """Build the wide star schema from Silver. Columns absent from the export are treated as null."""
    available = set(silver.columns)
    missing = (
        column for column in LEDGER_COLUMNS + DETAIL_COLUMNS if column not in available
    )
    ledger = silver.selectExpr(
        "*", *(f"CAST(NULL AS STRING) AS {column}" for column in missing)
    )

    members = DimensionMembers(ledger, dims.WIDE_DIMENSIONS)
    enrichers = {
        dims.INSTITUTION: lambda dim: enrichment.enrich_institution(
            dim, rules, run_time
        ),
        dims.ENTRY_TYPE: enrichment.enrich_entry_type,
        dims.CATEGORY: enrichment.category_hierarchy,
        dims.ACCOUNT: lambda dim: enrichment.enrich_account(dim, rules),
        dims.PAYMENT_METHOD: lambda dim: enrichment.enrich_payment_method(dim, rules),
        dims.ORIGIN: lambda dim: enrichment.enrich_origin(dim, rules),
        dims.COST_CENTER: lambda dim: enrichment.enrich_cost_center(dim, rules),
    }
    tables = {
        dimension.table: members.table(dimension) for dimension in dims.WIDE_DIMENSIONS
    }
    for dimension, enrich in enrichers.items():
        enriched = enrich(tables[dimension.table])
        tables[dimension.table] = enriched.selectExpr(
            "*", *_CURRENT_STATE_EXPRS.get(dimension, ())
        )

    # Parse first, with a SQL lambda that keeps the projection out of whole-stage codegen. Fused
    # with the nine joins, it would be too large for the JVM to JIT-compile and run at half speed.
    parsers = _NUMBER_PARSERS | _DETAIL_PARSERS
    parsers["historico"] = lambda column: let(present_or_null("memo"), memo=column)
    parsed = with_sql_columns(
        ledger, **{column: parse(column) for column, parse in parsers.items()}
    )
    fact = members.lookup_keys(add_typed_columns(parsed)).selectExpr(
        "row_no",
        *(dimension.key for dimension in dims.WIDE_DIMENSIONS),
        *_NUMBER_PARSERS,
        "entry_date AS data",
        "year(entry_date) AS ano",
        "quarter(entry_date) AS trimestre",
        "signed_amount AS valor",
        *_DETAIL_PARSERS,
    )
    return Star.of(members, tables, fact)

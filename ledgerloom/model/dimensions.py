"""Dimension definitions for the cash-flow models."""

from ledgerloom.functions.labels import format_cnpj, format_cpf, classify_tax_number
from ledgerloom.functions.parsing import parse_id, parse_time
from ledgerloom.functions.text import fill_missing, present_or_null
from ledgerloom.model.members import Dimension


def _single_label_dimension(name: str, column: str) -> Dimension:
    return Dimension(
        name, (column,), fill_missing(column), (f"{fill_missing(column)} AS {name}",)
    )


def id_or_name(id_column: str, name_column: str) -> str:
    """Return SQL for a counterparty's natural key: its id, else its name, prefixed to avoid collisions."""
    return f"coalesce(concat('#', {parse_id(id_column)}), concat('=', {fill_missing(name_column)}))"


INSTITUTION = Dimension(
    "instituicao", ("instituicao",), "instituicao", ("instituicao",)
)
ENTRY_TYPE = _single_label_dimension("tipo_lancamento", "tipo")
ACCOUNT = _single_label_dimension("conta", "conta")
COST_CENTER = _single_label_dimension("centro_custo", "centro_custo")
PAYMENT_METHOD = _single_label_dimension("forma_pagamento", "forma_pagamento")
SUPPLIER = _single_label_dimension("fornecedor", "fornecedor")

# The grain is the item code: an item booked under two categories is reported under the first.
CATEGORY = Dimension(
    "categoria",
    ("codigo_item", "codigo_categoria", "categoria", "item"),
    fill_missing("codigo_item"),
    (
        f"{fill_missing('codigo_item')} AS fk_categoria",
        f"{fill_missing('codigo_categoria')} AS codigo_categoria",
        f"{fill_missing('categoria')} AS descricao_categoria",
        f"{fill_missing('codigo_item')} AS codigo_item",
        f"{fill_missing('item')} AS descricao_item",
    ),
)

# Only timestamps found in the ledger, not a full calendar. Entries without a valid date get a null key.
TIME = Dimension(
    "tempo",
    ("data_lancamento",),
    parse_time("data_lancamento"),
    (
        "member_tempo AS data",
        "year(member_tempo) AS ano",
        "month(member_tempo) AS mes",
        "day(member_tempo) AS dia",
        "quarter(member_tempo) AS trimestre",
        "weekday(member_tempo) + 1 AS dia_semana",
        "date_format(member_tempo, 'MMMM') AS nome_mes",
        "date_format(member_tempo, 'EEEE') AS nome_dia_semana",
    ),
)

ORIGIN = Dimension(
    "origem",
    ("origem", "id_origem"),
    fill_missing("origem"),
    (
        f"{parse_id('id_origem')} AS id_origem",
        f"{fill_missing('origem')} AS nome_origem",
    ),
)

PERSON = Dimension(
    "pessoa",
    ("pessoa", "id_pessoa", "cpf", "tipo_pessoa"),
    id_or_name("id_pessoa", "pessoa"),
    (
        f"{parse_id('id_pessoa')} AS id_pessoa",
        f"{fill_missing('pessoa')} AS nome_pessoa",
        f"{format_cpf('cpf')} AS cpf",
        f"{present_or_null('tipo_pessoa')} AS tipo_pessoa",
        "true AS ativo",
    ),
)

# Supplier dimension for the wide model, keyed by the source id when available.
REGISTERED_SUPPLIER = Dimension(
    "fornecedor",
    ("fornecedor", "id_fornecedor", "cpf_cnpj"),
    id_or_name("id_fornecedor", "fornecedor"),
    (
        f"{parse_id('id_fornecedor')} AS id_fornecedor",
        f"{fill_missing('fornecedor')} AS nome_fornecedor",
        f"coalesce({format_cpf('cpf_cnpj')}, {format_cnpj('cpf_cnpj')}) AS cpf_cnpj",
        f"{classify_tax_number('cpf_cnpj')} AS tipo_documento",
        "true AS ativo",
    ),
)

STAR_DIMENSIONS = (
    INSTITUTION,
    ENTRY_TYPE,
    CATEGORY,
    ACCOUNT,
    COST_CENTER,
    PAYMENT_METHOD,
    SUPPLIER,
    TIME,
)

WIDE_DIMENSIONS = (
    INSTITUTION,
    ENTRY_TYPE,
    CATEGORY,
    ACCOUNT,
    PAYMENT_METHOD,
    ORIGIN,
    PERSON,
    REGISTERED_SUPPLIER,
    COST_CENTER,
)

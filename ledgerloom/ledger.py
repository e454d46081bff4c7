"""Cash ledger column names, export headers and default dimension members."""

from datetime import date

# Export headers required by the star schema, by ledger column. The misspellings match the exports.
REQUIRED_HEADERS = {
    "data_lancamento": "Data",
    "tipo": "Tipo",
    "codigo_categoria": "Classficação Categoria",
    "categoria": "Categoria",
    "codigo_item": "Classficação Item",
    "item": "Item",
    "conta": "Conta",
    "centro_custo": "Centro Custo",
    "forma_pagamento": "Forma Pagamento",
    "fornecedor": "Fornecedor",
    "valor": "Valor",
    "historico": "Histórico",
    "numero_documento": "Número Documento",
}
OPTIONAL_HEADERS = {"pessoa": "Pessoa Lançamento", "origem": "Origem"}
EXPORT_HEADERS = REQUIRED_HEADERS | OPTIONAL_HEADERS

IDENTITY_COLUMNS = ("id_lancamento", "id_fornecedor", "cpf_cnpj", "id_pessoa", "cpf")
LEDGER_COLUMNS = (*EXPORT_HEADERS, *IDENTITY_COLUMNS)

# Review, audit, payment-slip and cheque columns, present only in the wide ledger.
DETAIL_COLUMNS = (
    "tipo_pessoa",
    "id_origem",
    "numero_lancamento",
    "observacao",
    "conferido",
    "conferido_por",
    "data_conferencia",
    "id_pessoa_realizou_lancamento",
    "pessoa_realizou_lancamento",
    "data_criacao",
    "id_pessoa_ultima_alteracao",
    "pessoa_ultima_alteracao",
    "data_ultima_alteracao",
    "sequencial_remessa_boleto",
    "data_vencimento_boleto",
    "observacao_cheque",
    "numero_cheque",
    "agencia_cheque",
    "conta_cheque",
)

NOT_PROVIDED = "Não Informado"
UNALLOCATED = "Não Alocado"
UNALLOCATED_CODE = "NAO_ALOCADO"
ONE_OFF_ENTRY = "Lançamento Avulso"
OTHER = "Outros"

# Default dimension member to use when a column's value is missing.
DEFAULT_MEMBERS = {
    "tipo": NOT_PROVIDED,
    "codigo_categoria": UNALLOCATED_CODE,
    "categoria": UNALLOCATED,
    "codigo_item": UNALLOCATED_CODE,
    "item": UNALLOCATED,
    "conta": NOT_PROVIDED,
    "centro_custo": UNALLOCATED,
    "forma_pagamento": NOT_PROVIDED,
    "fornecedor": NOT_PROVIDED,
    "pessoa": NOT_PROVIDED,
    "origem": ONE_OFF_ENTRY,
}

# Valid-from date of an account's first version, so that backdated entries still match a version.
MIN_VALID_FROM = date(1900, 1, 1)

# Null markers that spreadsheets and data tools leave in exports, matched against the whole value.
NULL_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

WITH firsts AS (
    SELECT *,
        min(row_no) OVER (PARTITION BY instituicao) AS institution_row,
        min(row_no) OVER (PARTITION BY tipo) AS type_row,
        min(row_no) OVER (PARTITION BY codigo_item) AS item_row,
        min(row_no) OVER (PARTITION BY conta) AS account_row,
        min(row_no) OVER (PARTITION BY forma_pagamento) AS method_row,
        min(row_no) OVER (PARTITION BY origem) AS origin_row,
        min(row_no) OVER (PARTITION BY person, CASE WHEN person IS NULL THEN pessoa END) AS person_row,
        min(row_no) OVER (PARTITION BY firm, CASE WHEN firm IS NULL THEN fornecedor END) AS supplier_row,
        min(row_no) OVER (PARTITION BY centro_custo) AS centre_row
    FROM (SELECT *, $id(id_pessoa) AS person, $id(id_fornecedor) AS firm FROM entries)
)
SELECT row_no,
    dense_rank() OVER (ORDER BY institution_row) AS sk_instituicao,
    dense_rank() OVER (ORDER BY type_row) AS sk_tipo_lancamento,
    dense_rank() OVER (ORDER BY item_row) AS sk_categoria,
    dense_rank() OVER (ORDER BY account_row) AS sk_conta,
    dense_rank() OVER (ORDER BY method_row) AS sk_forma_pagamento,
    dense_rank() OVER (ORDER BY origin_row) AS sk_origem,
    dense_rank() OVER (ORDER BY person_row) AS sk_pessoa,
    dense_rank() OVER (ORDER BY supplier_row) AS sk_fornecedor,
    dense_rank() OVER (ORDER BY centre_row) AS sk_centro_custo,
    $id(numero_lancamento) AS numero_lancamento, $id(id_lancamento) AS id_lancamento,
    entry_date AS data, year(entry_date)::INT AS ano, quarter(entry_date)::INT AS trimestre,
    signed AS valor, $present(numero_documento) AS numero_documento, $present(historico) AS historico,
    $present(observacao) AS observacao, $present(conferido) AS conferido,
    $present(conferido_por) AS conferido_por, $time(data_conferencia)::DATE AS data_conferencia,
    $id(id_pessoa_realizou_lancamento) AS id_pessoa_realizou_lancamento,
    $present(pessoa_realizou_lancamento) AS pessoa_realizou_lancamento, $time(data_criacao) AS data_criacao,
    $id(id_pessoa_ultima_alteracao) AS id_pessoa_ultima_alteracao,
    $present(pessoa_ultima_alteracao) AS pessoa_ultima_alteracao,
    $time(data_ultima_alteracao) AS data_ultima_alteracao,
    $id(sequencial_remessa_boleto) AS sequencial_remessa_boleto,
    $time(data_vencimento_boleto)::DATE AS data_vencimento_boleto,
    $present(observacao_cheque) AS observacao_cheque, $present(numero_cheque) AS numero_cheque,
    $present(agencia_cheque) AS agencia_cheque, $present(conta_cheque) AS conta_cheque
FROM firsts

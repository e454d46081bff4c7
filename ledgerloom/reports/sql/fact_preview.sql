SELECT (row_number() OVER (ORDER BY entry_time DESC NULLS LAST, row_no))::INT AS place, row_no,
    entry_time AS data, instituicao, tipo AS tipo_lancamento, conta, fornecedor, amount AS valor
FROM entries
QUALIFY place <= 100

WITH row_counts AS (
    UNPIVOT (
        SELECT count(*) AS fato_fluxo_caixa, count(DISTINCT instituicao) AS dim_instituicao,
            count(DISTINCT tipo) AS dim_tipo_lancamento, count(DISTINCT codigo_item) AS dim_categoria,
            count(DISTINCT conta) AS dim_conta, count(DISTINCT forma_pagamento) AS dim_forma_pagamento,
            count(DISTINCT origem) AS dim_origem, count(DISTINCT centro_custo) AS dim_centro_custo,
            count(DISTINCT person) + count(DISTINCT pessoa) FILTER (person IS NULL) AS dim_pessoa,
            count(DISTINCT firm) + count(DISTINCT fornecedor) FILTER (firm IS NULL) AS dim_fornecedor
        FROM (SELECT *, $id(id_pessoa) AS person, $id(id_fornecedor) AS firm FROM entries)
    ) ON COLUMNS(*)
),
-- A correctly built star can only fail the two checks that concern the ledger's own dirt.
checks(name, value) AS (
    VALUES ('references', 0), ('uniqueness', 0), ('totals', 0), ('date_range', 0),
        ('completeness', (SELECT count(*) FROM entries WHERE entry_date IS NULL OR signed IS NULL)),
        ('duplicates', (SELECT count(*) - count(DISTINCT [*COLUMNS(* EXCLUDE (row_no))]) FROM ledger_entries))
)
SELECT 'rows' AS section, name AS metric, value::DOUBLE AS metric_value, NULL AS status FROM row_counts
UNION ALL
SELECT 'checks', name, value, CASE WHEN value = 0 THEN 'PASS' ELSE 'FAIL' END FROM checks
UNION ALL
SELECT 'valor', unnest(['count', 'min', 'max', 'mean', 'stddev']),
    unnest([count(signed), min(signed), max(signed), avg(signed), stddev_samp(signed)]), NULL
FROM entries

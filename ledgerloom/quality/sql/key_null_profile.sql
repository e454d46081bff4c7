WITH keys AS (
    SELECT unnest([
        {'name': 'sk_instituicao', 'is_null': false, 'is_default': false},
        {'name': 'sk_tipo_lancamento', 'is_null': false, 'is_default': $present(tipo) IS NULL},
        {'name': 'sk_categoria', 'is_null': false, 'is_default': $present(codigo_item) IS NULL},
        {'name': 'fk_categoria', 'is_null': false, 'is_default': $present(codigo_item) IS NULL},
        {'name': 'sk_conta', 'is_null': false, 'is_default': $present(conta) IS NULL},
        {'name': 'sk_centro_custo', 'is_null': false, 'is_default': $present(centro_custo) IS NULL},
        {'name': 'sk_forma_pagamento', 'is_null': false, 'is_default': $present(forma_pagamento) IS NULL},
        {'name': 'sk_fornecedor', 'is_null': false, 'is_default': $present(fornecedor) IS NULL},
        {'name': 'sk_tempo', 'is_null': $time(data_lancamento) IS NULL, 'is_default': false}
    ], recursive := true)
    FROM ledger_entries
)
SELECT name AS column_name, count(*) AS fact_rows, count(*) FILTER (is_null) AS null_keys,
    ((2000 * null_keys + fact_rows) // (2 * fact_rows)) / 10 AS null_percent,
    count(*) FILTER (is_default) AS default_keys, CASE WHEN null_keys > 0 THEN 'WARN' ELSE 'OK' END AS status
FROM keys GROUP BY name

WITH cells AS (
    SELECT instituicao, row_no, unnest([
        {'name': 'data_lancamento', 'cell': data_lancamento, 'valid': $time(data_lancamento) IS NOT NULL},
        {'name': 'tipo', 'cell': tipo, 'valid': $sign(tipo) IS NOT NULL},
        {'name': 'codigo_categoria', 'cell': codigo_categoria, 'valid': true},
        {'name': 'conta', 'cell': conta, 'valid': true},
        {'name': 'forma_pagamento', 'cell': forma_pagamento, 'valid': true},
        {'name': 'valor', 'cell': valor, 'valid': $amount(valor) IS NOT NULL},
        {'name': 'id_lancamento', 'cell': id_lancamento, 'valid': $id(id_lancamento) IS NOT NULL},
        {'name': 'numero_lancamento', 'cell': numero_lancamento, 'valid': $id(numero_lancamento) IS NOT NULL}
    ], recursive := true)
    FROM ledger_entries
)
SELECT instituicao, name AS column_name, count(*) AS entries,
    count(*) FILTER ($present(cell) IS NULL) AS missing_cells,
    count(*) FILTER ($present(cell) IS NOT NULL AND NOT valid) AS invalid_cells,
    min(row_no) FILTER ($present(cell) IS NULL OR NOT valid) AS first_bad_row_no,
    CASE WHEN missing_cells + invalid_cells = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM cells GROUP BY instituicao, name

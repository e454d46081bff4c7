SELECT row_no, $present(codigo_categoria) AS label,
    (label IS NOT NULL AND $time(data_lancamento) < DATE '2026-07-01') IS TRUE AS is_training
FROM ledger_entries

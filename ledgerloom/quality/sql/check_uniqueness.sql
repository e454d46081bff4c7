SELECT check_name, min(row_no) AS first_row_no, max(row_no) AS last_row_no, instituicao, key_value,
    count(*) AS copies
FROM (
    SELECT 'id_lancamento' AS check_name, row_no, instituicao, id_lancamento AS key_value, NULL AS cells
    FROM ledger_entries WHERE $present(id_lancamento) IS NOT NULL
    UNION ALL
    SELECT 'numero_lancamento', row_no, instituicao, numero_lancamento, NULL
    FROM ledger_entries WHERE $present(numero_lancamento) IS NOT NULL
    UNION ALL
    SELECT 'whole_row', row_no, instituicao, NULL, [*COLUMNS(* EXCLUDE (row_no))] FROM ledger_entries
)
GROUP BY check_name, instituicao, key_value, cells
HAVING copies > 1

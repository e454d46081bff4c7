WITH bills AS (
    SELECT * FROM entries
    WHERE paid > 0 AND entry_date IS NOT NULL AND named_supplier IS NOT NULL
        AND $present(id_lancamento) IS NOT NULL AND $present(numero_documento) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY instituicao, id_lancamento ORDER BY row_no) = 1
)
SELECT row_no, lag(row_no) OVER alike AS previous_row_no, instituicao, fornecedor, numero_documento,
    entry_date AS data, (entry_date - lag(entry_date) OVER alike)::INT AS days_apart, paid AS amount
FROM bills
WINDOW alike AS (PARTITION BY instituicao, fornecedor, numero_documento, paid ORDER BY entry_date, row_no)
QUALIFY days_apart <= 7

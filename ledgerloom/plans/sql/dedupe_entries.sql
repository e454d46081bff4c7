WITH contents AS (
    SELECT *, [*COLUMNS(* EXCLUDE (row_no))] AS cells, $present(id_lancamento) AS id FROM ledger_entries
),
copies AS (
    SELECT min(row_no) AS row_no, count(*) AS copies, max(row_no) AS last_row_no,
        count(DISTINCT cells) > 1 AS conflicting
    FROM contents
    GROUP BY instituicao, id, CASE WHEN id IS NULL THEN cells END
)
SELECT row_no, instituicao, id_lancamento, data_lancamento, valor, historico,
    copies, last_row_no, conflicting
FROM copies JOIN ledger_entries USING (row_no)

SELECT e.instituicao, $present(raw.codigo_categoria) AS code, count(*) AS payments
FROM entries e JOIN ledger_entries raw USING (row_no)
WHERE paid > 0 AND code IS NOT NULL GROUP BY ALL

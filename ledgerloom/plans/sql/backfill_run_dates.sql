WITH chosen AS (
    SELECT run_date, file_id, instituicao
    FROM (SELECT *, unnest(['2026-10-31', '2026-11-30', '2026-12-31'])::DATE AS run_date FROM export_texts)
    JOIN institutions USING (source_id)
    WHERE file_time::DATE <= run_date
    QUALIFY row_number() OVER (
        PARTITION BY run_date, source_id ORDER BY file_time DESC, file_name, file_id DESC) = 1
)
SELECT run_date, instituicao,
    row_number() OVER (PARTITION BY run_date ORDER BY min(source_id)) AS sk_instituicao,
    count(*) AS entries, count(*) - count($time(data_lancamento)) AS undated,
    count(DISTINCT fornecedor) AS suppliers, sum($amount(valor))::DECIMAL(28,2) AS total_valor,
    CASE WHEN run_date = DATE '2026-11-30' THEN count(*) END AS warehouse_entries
FROM export_entries JOIN chosen USING (file_id)
GROUP BY run_date, instituicao

WITH chosen AS (
    SELECT file_id, instituicao
    FROM landed_files
    WHERE ends_with(file_name, '.csv') AND octet_length(file_bytes) > 0
    QUALIFY row_number() OVER (
        PARTITION BY source_id ORDER BY coalesce(created_at, updated_at) DESC, file_name, file_id DESC) = 1
),
silver AS (
    SELECT *, row_number() OVER (ORDER BY source_id, record_no) AS row_no,
        coalesce(nullif(tipo, ''), 'Não Informado') AS tipo_lancamento
    FROM export_entries JOIN chosen USING (file_id)
),
activity AS (
    SELECT instituicao, tipo_lancamento,
        min(min(row_no)) OVER (PARTITION BY instituicao) AS institution_row,
        min(min(row_no)) OVER (PARTITION BY tipo_lancamento) AS type_row,
        count(*) AS entries, count(*) - count($time(data_lancamento)) AS undated,
        count(DISTINCT fornecedor) AS suppliers, count(DISTINCT conta) AS accounts,
        sum($amount(valor))::DECIMAL(28,2) AS total_valor
    FROM silver GROUP BY instituicao, tipo_lancamento
)
SELECT instituicao, tipo_lancamento, dense_rank() OVER (ORDER BY institution_row) AS sk_instituicao,
    dense_rank() OVER (ORDER BY type_row) AS sk_tipo_lancamento,
    entries, undated, suppliers, accounts, total_valor
FROM activity

WITH sightings AS (
    SELECT 'dim_fornecedor' AS table_name, position, is_newest, $id(id_fornecedor) AS member_id,
        coalesce(nullif(fornecedor, ''), 'Não Informado') AS name, cpf_cnpj AS tax_number
    FROM snapshot_lines
    UNION ALL
    SELECT 'dim_pessoa', position, is_newest, $id(id_pessoa),
        coalesce(nullif(pessoa, ''), 'Não Informado'), cpf
    FROM snapshot_lines
)
SELECT table_name, row_number() OVER (PARTITION BY table_name ORDER BY min(position)) AS sk, member_id,
    arg_max(name, position) AS nome, nullif(arg_max(tax_number, position), '') AS documento,
    bool_or(is_newest) AS ativo
FROM sightings
GROUP BY table_name, member_id, CASE WHEN member_id IS NULL THEN name END

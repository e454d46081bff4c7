SELECT row_number() OVER (ORDER BY first_position) AS sk_categoria, code AS codigo_item,
    coalesce(nullif(codigo_categoria, ''), 'NAO_ALOCADO') AS codigo_categoria,
    coalesce(nullif(categoria, ''), 'Não Alocado') AS descricao_categoria,
    coalesce(nullif(item, ''), 'Não Alocado') AS descricao_item, exported_at AS last_exported_at, ativo
FROM (
    SELECT *, coalesce(nullif(codigo_item, ''), 'NAO_ALOCADO') AS code,
        min(position) OVER (PARTITION BY code) AS first_position,
        bool_or(is_newest) OVER (PARTITION BY code) AS ativo
    FROM snapshot_lines
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY exported_at DESC, instituicao DESC, line_no) = 1
)

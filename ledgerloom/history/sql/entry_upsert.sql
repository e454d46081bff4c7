SELECT instituicao, id_lancamento, min(exported_at) OVER entry AS first_exported_at,
    exported_at AS last_exported_at, entry_date AS data,
    coalesce(nullif(codigo_item, ''), 'NAO_ALOCADO') AS codigo_item,
    coalesce(nullif(fornecedor, ''), 'Não Informado') AS fornecedor,
    signed AS signed_amount, NOT is_newest AS is_deleted
FROM identified_entries
WINDOW entry AS (PARTITION BY instituicao, id_lancamento)
QUALIFY exported_at = max(exported_at) OVER entry

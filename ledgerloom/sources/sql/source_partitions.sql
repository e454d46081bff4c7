SELECT source_id, instituicao,
    coalesce(nullif(folder, ''), translate(lower(instituicao), ' ãáé', '_aae')) AS folder,
    regexp_replace(lower(instituicao), '[ -]', '_', 'g') AS nome_instituicao_normalizado
FROM institutions

SELECT row_number() OVER (ORDER BY row_no) AS sk_fornecedor, id AS id_fornecedor,
    fornecedor AS nome_fornecedor,
    CASE len(d)
        WHEN 11 THEN d[1:3] || '.' || d[4:6] || '.' || d[7:9] || '-' || d[10:11]
        WHEN 14 THEN d[1:2] || '.' || d[3:5] || '.' || d[6:8] || '/' || d[9:12] || '-' || d[13:14]
    END AS cpf_cnpj,
    CASE len(d) WHEN 11 THEN 'CPF' WHEN 14 THEN 'CNPJ' END AS tipo_documento, true AS ativo
FROM (
    SELECT *, $id(id_fornecedor) AS id, regexp_replace(cpf_cnpj, '[^0-9]', '', 'g') AS d
    FROM entries
    QUALIFY row_number() OVER (PARTITION BY id, CASE WHEN id IS NULL THEN fornecedor END ORDER BY row_no) = 1
)

SELECT row_number() OVER (ORDER BY row_no) AS sk_pessoa, id AS id_pessoa, pessoa AS nome_pessoa,
    CASE WHEN len(d) = 11 THEN d[1:3] || '.' || d[4:6] || '.' || d[7:9] || '-' || d[10:11] END AS cpf,
    $present(tipo_pessoa) AS tipo_pessoa, true AS ativo
FROM (
    SELECT *, $id(id_pessoa) AS id, regexp_replace(cpf, '[^0-9]', '', 'g') AS d
    FROM entries
    QUALIFY row_number() OVER (PARTITION BY id, CASE WHEN id IS NULL THEN pessoa END ORDER BY row_no) = 1
)

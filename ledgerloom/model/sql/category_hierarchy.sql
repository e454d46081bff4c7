SELECT sk AS sk_categoria, codigo_categoria AS classificacao_categoria, categoria AS nome_categoria,
    item AS nome_item, codigo_item AS classificacao_item,
    s[1] AS nivel_1, s[1] || '.' || s[2] AS nivel_2, s[1] || '.' || s[2] || '.' || s[3] AS nivel_3,
    CASE s[1] WHEN '1' THEN 'Receita' WHEN '2' THEN 'Despesa' WHEN '3' THEN 'Projetos'
        ELSE 'Outros' END AS tipo_categoria
FROM members JOIN (SELECT *, string_split(codigo_categoria, '.') AS s FROM entries) USING (row_no)
WHERE dimension = 'categoria'

SELECT sk AS sk_categoria, codigo_item AS fk_categoria, codigo_categoria,
    categoria AS descricao_categoria, codigo_item, item AS descricao_item
FROM members JOIN entries USING (row_no)
WHERE dimension = 'categoria'

WITH keys AS (
    SELECT e.row_no, map(list(dimension), list(sk)) AS sk
    FROM entry_members e JOIN members USING (dimension, member)
    GROUP BY e.row_no
)
SELECT row_no, entry_time AS data, sk['instituicao'] AS sk_instituicao,
    sk['tipo_lancamento'] AS sk_tipo_lancamento, sk['categoria'] AS sk_categoria,
    codigo_item AS fk_categoria, sk['conta'] AS sk_conta, sk['centro_custo'] AS sk_centro_custo,
    sk['forma_pagamento'] AS sk_forma_pagamento, sk['fornecedor'] AS sk_fornecedor,
    sk['tempo'] AS sk_tempo, amount AS valor, historico, numero_documento,
    TIMESTAMP '2027-01-01' AS data_hora_coleta
FROM entries JOIN keys USING (row_no)

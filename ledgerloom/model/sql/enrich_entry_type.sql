SELECT sk AS sk_tipo_lancamento, member AS tipo, $sign(member) AS sinal,
    CASE sinal WHEN 1 THEN 'Entrada de caixa' WHEN -1 THEN 'Saída de caixa'
        ELSE 'Tipo sem sinal definido' END AS descricao
FROM members
WHERE dimension = 'tipo_lancamento'

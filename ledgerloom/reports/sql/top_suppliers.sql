SELECT (row_number() OVER (ORDER BY sum(amount) DESC NULLS LAST, fornecedor))::INT AS place, fornecedor,
    sum(amount)::DECIMAL(28,2) AS total_gasto
FROM entries GROUP BY fornecedor
QUALIFY place <= 10

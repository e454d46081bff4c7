SELECT instituicao, fornecedor,
    (rank() OVER (PARTITION BY instituicao ORDER BY sum(paid) DESC))::INT AS spend_rank,
    count(*) AS payments, sum(paid)::DECIMAL(28,2) AS outflow,
    sum(paid) / sum(sum(paid)) OVER (PARTITION BY instituicao) AS outflow_share
FROM entries WHERE paid > 0 GROUP BY instituicao, fornecedor
QUALIFY spend_rank <= 10

SELECT instituicao, centro_custo, count(*) AS entries, sum(received)::DECIMAL(28,2) AS inflow,
    sum(paid)::DECIMAL(28,2) AS outflow, sum(received - paid)::DECIMAL(28,2) AS net,
    sum(paid) / nullif(sum(sum(paid)) OVER (PARTITION BY instituicao), 0) AS outflow_share
FROM entries GROUP BY instituicao, centro_custo

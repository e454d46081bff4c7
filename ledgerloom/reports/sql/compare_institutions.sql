SELECT month_start, instituicao, sum(received)::DECIMAL(28,2) AS inflow,
    sum(paid)::DECIMAL(28,2) AS outflow, sum(received - paid)::DECIMAL(28,2) AS net,
    sum(received) / nullif(sum(sum(received)) OVER (PARTITION BY month_start), 0) AS inflow_share,
    sum(paid) / nullif(sum(sum(paid)) OVER (PARTITION BY month_start), 0) AS outflow_share,
    rank() OVER (PARTITION BY month_start ORDER BY sum(received - paid) DESC) AS net_rank
FROM entries GROUP BY month_start, instituicao

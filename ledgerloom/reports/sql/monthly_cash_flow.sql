SELECT month_start, star_code AS codigo_categoria, star_name AS descricao_categoria, count(*) AS entries,
    sum(received)::DECIMAL(28,2) AS inflow, sum(paid)::DECIMAL(28,2) AS outflow,
    sum(received - paid)::DECIMAL(28,2) AS net
FROM filed_entries GROUP BY ALL

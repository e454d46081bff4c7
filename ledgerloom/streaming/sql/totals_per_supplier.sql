SELECT fornecedor, count(*) AS entries, sum(received) AS inflow, sum(paid) AS outflow
FROM entries GROUP BY fornecedor

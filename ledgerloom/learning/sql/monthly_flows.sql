SELECT instituicao, month_start, sum(received) AS inflow, sum(paid) AS outflow
FROM entries WHERE entry_date IS NOT NULL GROUP BY ALL

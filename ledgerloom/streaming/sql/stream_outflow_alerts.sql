SELECT instituicao, window_start, window_start + 7 AS window_end,
    sum(received)::DECIMAL(28,2) AS inflow, sum(paid)::DECIMAL(28,2) AS outflow,
    count(*) FILTER (paid > 0) AS payments, max(paid) AS largest_payment
FROM (SELECT *, entry_date - unnest(range(7))::INT AS window_start FROM entries WHERE entry_date IS NOT NULL)
GROUP BY instituicao, window_start
HAVING outflow - inflow > 10000

WITH calendar AS (
    SELECT instituicao,
        unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM entries GROUP BY instituicao
),
monthly AS (
    SELECT instituicao, month_start, coalesce(sum(signed), 0)::DECIMAL(28,2) AS net
    FROM calendar LEFT JOIN entries USING (instituicao, month_start) GROUP BY ALL
)
SELECT *, (sum(net) OVER months)::DECIMAL(28,2) AS running_balance,
    (net - lag(net) OVER months)::DECIMAL(28,2) AS month_change,
    (net - lag(net, 12) OVER months)::DECIMAL(28,2) AS year_change,
    avg(net) OVER (months ROWS 2 PRECEDING) AS average_3m
FROM monthly WINDOW months AS (PARTITION BY instituicao ORDER BY month_start)

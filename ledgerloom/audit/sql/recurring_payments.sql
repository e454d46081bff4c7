SELECT instituicao, fornecedor, paid AS amount, min(month_start) AS first_month,
    max(month_start) AS last_month, count(DISTINCT month_start)::INT AS months, count(*) AS payments,
    sum(paid)::DECIMAL(28,2) AS outflow, last_month >= DATE '2026-12-01' AS ongoing
FROM (
    SELECT *, month_start - to_months(
        (dense_rank() OVER (PARTITION BY instituicao, fornecedor, paid ORDER BY month_start))::INT) AS run
    FROM entries WHERE paid > 0 AND entry_date IS NOT NULL AND named_supplier IS NOT NULL
)
GROUP BY instituicao, fornecedor, paid, run
HAVING months >= 3

WITH gifts AS (
    SELECT (instituicao, $id(id_pessoa)) AS contributor, month_start, received,
        min(month_start) OVER (PARTITION BY contributor) AS cohort_month
    FROM entries WHERE received > 0 AND entry_date IS NOT NULL AND $id(id_pessoa) IS NOT NULL
),
sizes AS (SELECT cohort_month, count(DISTINCT contributor) AS cohort_size FROM gifts GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INT AS months_since, cohort_size,
    count(DISTINCT contributor) AS active_contributors, active_contributors / cohort_size AS retention,
    sum(received)::DECIMAL(28,2) AS inflow
FROM gifts JOIN sizes USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size

WITH lines AS (
    SELECT instituicao, entry_date AS day, split_part(star_code, '.', 1) AS class,
        coalesce(signed, 0) AS cash, 0 AS accrued
    FROM filed_entries
    UNION ALL
    SELECT instituicao, accrued_on, '', 0, coalesce(amount, 0)
    FROM (SELECT DISTINCT ON (adjustment_id) * FROM accrual_adjustments)
)
SELECT instituicao, year(day)::INT AS ano, quarter(day)::INT AS trimestre,
    sum(if(class IN ('1', '2'), cash, 0) + accrued)::DECIMAL(28,2) AS accrual_result,
    sum(-accrued)::DECIMAL(28,2) AS non_cash_reversal,
    sum(if(class IN ('1', '2'), cash, 0))::DECIMAL(28,2) AS operating_cash,
    sum(if(class = '3', cash, 0))::DECIMAL(28,2) AS project_cash,
    sum(if(class NOT IN ('1', '2', '3'), cash, 0))::DECIMAL(28,2) AS other_cash,
    sum(cash)::DECIMAL(28,2) AS net_cash
FROM lines GROUP BY ALL

WITH days AS (
    SELECT instituicao, coalesce($account(conta).number, conta) AS account_key, entry_date AS data,
        sum(received)::DECIMAL(28,2) AS inflow, sum(paid)::DECIMAL(28,2) AS outflow
    FROM entries WHERE entry_date IS NOT NULL GROUP BY ALL
),
balances AS (
    SELECT *, sum(inflow - outflow) OVER (PARTITION BY instituicao, account_key ORDER BY data) AS balance
    FROM days
)
SELECT * EXCLUDE (balance), (balance - inflow + outflow)::DECIMAL(28,2) AS opening_balance,
    balance::DECIMAL(28,2) AS closing_balance,
    (greatest(0, max(balance) OVER (PARTITION BY instituicao, account_key ORDER BY data)) - balance)
        ::DECIMAL(28,2) AS drawdown
FROM balances

SELECT instituicao, lag(number) OVER (PARTITION BY instituicao ORDER BY number) + 1 AS gap_start,
    number - 1 AS gap_end, number - gap_start AS absent_numbers
FROM (SELECT DISTINCT instituicao, $id(numero_lancamento) AS number FROM ledger_entries)
QUALIFY absent_numbers > 0

SELECT row_no, entry_time AS data, amount, sinal, signed AS signed_amount,
    CASE WHEN $present(data_lancamento) IS NULL THEN 'missing_date'
        WHEN entry_time IS NULL THEN 'bad_date'
        WHEN $present(valor) IS NULL THEN 'missing_amount'
        WHEN amount IS NULL THEN 'bad_amount'
        WHEN sinal IS NULL THEN 'unknown_type' END AS problem
FROM entries

SELECT row_no, instituicao, $time(data_lancamento) AS data, tipo, valor, historico
FROM ledger_entries
WHERE year(data) = 2025
    AND instituicao IN (SELECT instituicao FROM institutions WHERE folder IS NOT NULL)

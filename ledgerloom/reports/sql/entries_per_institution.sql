SELECT instituicao AS nome_instituicao, count(*) AS total_movimentos FROM ledger_entries GROUP BY ALL

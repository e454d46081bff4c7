SELECT instituicao, min(row_no) AS first_row_no, count(*) AS num_linhas FROM ledger_entries GROUP BY ALL

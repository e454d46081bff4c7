SELECT row_no, $time(COLUMNS('^data_')) FROM ledger_entries

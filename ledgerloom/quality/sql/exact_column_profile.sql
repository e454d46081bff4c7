SELECT column_name, count(*) - count(cell) AS null_cells,
    count(cell) - count($present(cell)) AS blank_cells, count($present(cell)) AS present_cells,
    min(len($present(cell))) AS min_length, max(len($present(cell))) AS max_length,
    count(DISTINCT $present(cell)) AS distinct_values
FROM ledger_entries UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
GROUP BY column_name

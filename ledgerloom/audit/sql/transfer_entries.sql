SELECT entry_date, row_no, instituicao, abs(signed) AS size, signed > 0 AS is_receipt
FROM entries WHERE starts_with(codigo_categoria, '4.') AND signed <> 0 AND entry_date IS NOT NULL

SELECT instituicao, id_lancamento, exported_at, line_no, entry_date AS data, signed AS signed_amount
FROM snapshot_lines WHERE id_lancamento <> ''

SELECT instituicao, exported_at, line_no, received_at,
    $meaningful(COLUMNS(* EXCLUDE (instituicao, exported_at, line_no, received_at)))
FROM snapshot_rows

SELECT instituicao, exported_at::DATE AS export_date, exported_at, count(*) AS stored_rows,
    max(line_no) AS last_line_no, coalesce(sum(signed), 0)::DECIMAL(28,2) AS net
FROM snapshot_lines GROUP BY instituicao, exported_at
QUALIFY exported_at = max(exported_at) OVER (PARTITION BY instituicao, exported_at::DATE)

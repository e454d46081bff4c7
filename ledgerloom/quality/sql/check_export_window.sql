SELECT instituicao, exported_at, count(*) AS entries, count(*) - count(entry_date) AS undated,
    count(*) FILTER (entry_date < DATE '2025-01-01') AS too_early,
    count(*) FILTER (entry_date > exported_at::DATE) AS too_late,
    min(entry_date) AS min_date, max(entry_date) AS max_date,
    CASE WHEN too_early + too_late = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM snapshot_lines GROUP BY instituicao, exported_at

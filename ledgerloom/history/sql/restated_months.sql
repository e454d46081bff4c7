SELECT p.instituicao, p.exported_at, month_start, previous_exported_at,
    count(*) FILTER (l.exported_at < p.exported_at) AS old_entries,
    count(*) FILTER (l.exported_at = p.exported_at) AS new_entries,
    coalesce(sum(signed) FILTER (l.exported_at < p.exported_at), 0)::DECIMAL(28,2) AS old_net,
    coalesce(sum(signed) FILTER (l.exported_at = p.exported_at), 0)::DECIMAL(28,2) AS new_net,
    (new_net - old_net)::DECIMAL(28,2) AS net_change
FROM snapshot_pairs p JOIN snapshot_lines l
    ON l.instituicao = p.instituicao AND l.exported_at IN (p.exported_at, p.previous_exported_at)
WHERE month_start < date_trunc('month', previous_exported_at)
GROUP BY p.instituicao, p.exported_at, month_start, previous_exported_at
HAVING old_entries <> new_entries OR old_net <> new_net

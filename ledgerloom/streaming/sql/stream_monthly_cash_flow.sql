SELECT instituicao, month_start, exported_at, count(*) AS entries,
    sum(greatest(signed, 0))::DECIMAL(28,2) AS inflow, sum(greatest(-signed, 0))::DECIMAL(28,2) AS outflow,
    coalesce(sum(signed), 0)::DECIMAL(28,2) AS net
FROM snapshot_lines WHERE is_newest GROUP BY ALL

SELECT instituicao, year(entry_date)::INT AS ano, depth::INT AS depth,
    CASE WHEN depth >= 1 THEN s[1] END AS nivel_1,
    CASE WHEN depth >= 2 THEN s[1] || '.' || s[2] END AS nivel_2,
    CASE WHEN depth >= 3 THEN s[1] || '.' || s[2] || '.' || s[3] END AS nivel_3,
    count(*) AS entries, sum(received)::DECIMAL(28,2) AS inflow, sum(paid)::DECIMAL(28,2) AS outflow,
    sum(received - paid)::DECIMAL(28,2) AS net
FROM (SELECT *, string_split(star_code, '.') AS s, unnest(range(4)) AS depth FROM filed_entries)
GROUP BY ALL

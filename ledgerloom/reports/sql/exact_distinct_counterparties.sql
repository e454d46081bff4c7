SELECT grain, date_trunc(nullif(grain, 'all'), entry_date)::DATE AS period_start, count(*) AS entries,
    count(DISTINCT $id(id_pessoa)) AS contributors, count(DISTINCT named_supplier) AS suppliers
FROM (SELECT *, unnest(['month', 'quarter', 'year', 'all']) AS grain FROM entries)
WHERE entry_date IS NOT NULL GROUP BY ALL

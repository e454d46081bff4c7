SELECT codigo_item, codigo_categoria AS booked_codigo_categoria, star_code AS star_codigo_categoria,
    count(*) AS entries, count(DISTINCT instituicao) AS institutions,
    sum(received)::DECIMAL(28,2) AS inflow, sum(paid)::DECIMAL(28,2) AS outflow, min(row_no) AS first_row_no
FROM filed_entries WHERE codigo_categoria <> star_code GROUP BY ALL

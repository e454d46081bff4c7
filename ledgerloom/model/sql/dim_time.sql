SELECT sk AS sk_tempo, entry_time AS data, year(data)::INT AS ano, month(data)::INT AS mes,
    day(data)::INT AS dia, quarter(data)::INT AS trimestre, isodow(data)::INT AS dia_semana,
    monthname(data) AS nome_mes, dayname(data) AS nome_dia_semana
FROM members JOIN entries USING (row_no)
WHERE dimension = 'tempo'

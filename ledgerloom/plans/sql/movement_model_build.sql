SELECT row_number() OVER (ORDER BY e.row_no) AS id_movimento, e.row_no, sk AS id_instituicao,
    instituicao AS nome_instituicao,
    regexp_replace(lower(instituicao), '[ -]', '_', 'g') AS nome_instituicao_normalizado,
    entry_date AS data, signed AS valor,
    TIMESTAMP '2027-01-01' AS data_processamento, TIMESTAMP '2027-01-01 01:00:00' AS data_carga
FROM entries e JOIN members ON dimension = 'instituicao' AND member = instituicao

WITH headers AS (
    SELECT file_id, source_id, file_time,
        [header[i] FOR i IN range(1, len(header) + 1) IF list_position(header, header[i]) = i] AS names
    FROM export_headers
),
paired AS (
    SELECT *, lag(file_id) OVER files AS previous_file_id, lag(names) OVER files AS earlier
    FROM headers WINDOW files AS (PARTITION BY source_id ORDER BY file_time, file_id)
)
SELECT file_id, source_id, previous_file_id,
    array_to_string(list_sort([n FOR n IN [
        'Data', 'Tipo', 'Classficação Categoria', 'Categoria', 'Classficação Item', 'Item', 'Conta',
        'Centro Custo', 'Forma Pagamento', 'Fornecedor', 'Valor', 'Histórico', 'Número Documento'
    ] IF n NOT IN names]), ';') AS lacking,
    CASE WHEN earlier IS NOT NULL
        THEN array_to_string(list_sort([n FOR n IN names IF n NOT IN earlier]), ';') END AS added,
    CASE WHEN earlier IS NOT NULL
        THEN array_to_string(list_sort([n FOR n IN earlier IF n NOT IN names]), ';') END AS removed,
    [n FOR n IN names IF n IN earlier] <> [n FOR n IN earlier IF n IN names] AS reordered
FROM paired

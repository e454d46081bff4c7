-- Tables that the plain SQL of several queries shares. Only those that a query uses are computed.
WITH
-- Every CSV export as numbered records of unquoted fields; record 0 is the header.
export_texts AS (
    SELECT * EXCLUDE (file_bytes), coalesce(created_at, updated_at) AS file_time,
        CASE WHEN try(decode(file_bytes)) IS NULL THEN 'ISO-8859-1' ELSE 'UTF-8' END AS encoding,
        coalesce(
            regexp_replace(try(decode(file_bytes)), '^\x{FEFF}', ''),
            array_to_string([chr(('0x' || h)::INT) FOR h IN regexp_extract_all(hex(file_bytes), '..')], '')
        ) AS text
    FROM export_files
    WHERE ends_with(file_name, '.csv') AND octet_length(file_bytes) > 0
),
export_records AS (
    SELECT file_id, record_no,
        [CASE WHEN f[2] = '"' THEN replace(f[3:-2], '""', '"') ELSE f[2:] END
            FOR f IN regexp_extract_all(';' || record, ';(?:[^";]|"[^"]*")*')] AS fields
    FROM (
        SELECT file_id, unnest(records) AS record, generate_subscripts(records, 1) - 1 AS record_no
        FROM (
            SELECT file_id, [regexp_replace(r, '\r$', '')
                FOR r IN regexp_extract_all(text, '(?:[^"\n]|"[^"]*")+') IF r <> chr(13)] AS records
            FROM export_texts
        )
    )
),
export_headers AS (
    SELECT t.* EXCLUDE (text), coalesce(r.fields, []) AS header
    FROM export_texts t LEFT JOIN export_records r ON r.file_id = t.file_id AND r.record_no = 0
),
export_entries AS (
    SELECT file_id, source_id, record_no, $cleanse(COLUMNS(* EXCLUDE (file_id, source_id, record_no)))
    FROM (
        SELECT file_id, source_id,
            row_number() OVER (PARTITION BY file_id ORDER BY r.record_no) AS record_no,
            fields[list_position(header, 'Data')] AS data_lancamento,
            fields[list_position(header, 'Tipo')] AS tipo,
            fields[list_position(header, 'Classficação Categoria')] AS codigo_categoria,
            fields[list_position(header, 'Categoria')] AS categoria,
            fields[list_position(header, 'Classficação Item')] AS codigo_item,
            fields[list_position(header, 'Item')] AS item,
            fields[list_position(header, 'Conta')] AS conta,
            fields[list_position(header, 'Centro Custo')] AS centro_custo,
            fields[list_position(header, 'Forma Pagamento')] AS forma_pagamento,
            fields[list_position(header, 'Fornecedor')] AS fornecedor,
            fields[list_position(header, 'Valor')] AS valor,
            fields[list_position(header, 'Histórico')] AS historico,
            fields[list_position(header, 'Número Documento')] AS numero_documento,
            fields[list_position(header, 'Pessoa Lançamento')] AS pessoa,
            fields[list_position(header, 'Origem')] AS origem
        FROM export_records r JOIN export_headers USING (file_id)
        WHERE r.record_no > 0 AND len(fields) <= len(header)
    )
),
files_in_force AS (
    SELECT file_id, instituicao
    FROM export_texts JOIN institutions USING (source_id)
    QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY file_time DESC, file_name, file_id DESC) = 1
),
landed_files AS (
    SELECT *, 'bronze/' || coalesce(nullif(folder, ''), translate(lower(instituicao), ' ãáé', '_aae'))
        || '/' || file_name AS bronze_path
    FROM export_files JOIN institutions USING (source_id)
    WHERE NOT (ends_with(file_name, '.tmp') OR ends_with(file_name, '.crdownload'))
    QUALIFY row_number() OVER (PARTITION BY bronze_path ORDER BY file_id DESC) = 1
),
-- The objects that lie in a folder, and Gold's files with their table and version.
objects AS (
    SELECT *, split_part(object_path, '/', 1) AS layer, split_part(object_path, '/', 2) AS folder,
        coalesce(created_at, updated_at) AS file_time,
        CASE WHEN created_at IS NULL THEN 'updated' ELSE 'created' END AS file_time_source
    FROM bucket_objects
    WHERE len(string_split(object_path, '/')) >= 3
),
gold_versions AS (
    SELECT object_path, folder, size_bytes,
        coalesce(nullif(trim(replace(regexp_replace(stem, '^\d{8}[\d_]{0,7}_?', ''), '_rpa', ''), '_'), ''), stem)
            AS table_name,
        coalesce(name_time, file_time) AS version_ts,
        CASE WHEN name_time IS NULL THEN file_time_source ELSE 'name' END AS time_source
    FROM (
        SELECT *, string_split(object_path, '/')[-1][:-9] AS stem,
            [t FOR t IN [
                try_strptime(regexp_extract(stem, '\d{8}_\d{6}'), '%Y%m%d_%H%M%S'),
                try_strptime(regexp_extract(stem, '\d{14}'), '%Y%m%d%H%M%S'),
                try_strptime(regexp_extract(stem, '\d{8}'), '%Y%m%d')
            ] IF year(t) >= 1][1] AS name_time
        FROM objects
        WHERE layer = 'gold' AND ends_with(object_path, '.parquet')
    )
),
-- The ledger with defaults applied and with its date and amounts parsed.
entries AS (
    SELECT * REPLACE (
            coalesce($present(tipo), 'Não Informado') AS tipo,
            coalesce($present(codigo_categoria), 'NAO_ALOCADO') AS codigo_categoria,
            coalesce($present(categoria), 'Não Alocado') AS categoria,
            coalesce($present(codigo_item), 'NAO_ALOCADO') AS codigo_item,
            coalesce($present(item), 'Não Alocado') AS item,
            coalesce($present(conta), 'Não Informado') AS conta,
            coalesce($present(centro_custo), 'Não Alocado') AS centro_custo,
            coalesce($present(forma_pagamento), 'Não Informado') AS forma_pagamento,
            coalesce($present(fornecedor), 'Não Informado') AS fornecedor,
            coalesce($present(pessoa), 'Não Informado') AS pessoa,
            coalesce($present(origem), 'Lançamento Avulso') AS origem
        ),
        $present(fornecedor) AS named_supplier,
        $time(data_lancamento) AS entry_time,
        entry_time::DATE AS entry_date,
        date_trunc('month', entry_time)::DATE AS month_start,
        $amount(valor) AS amount,
        $sign(tipo) AS sinal,
        CASE sinal WHEN 1 THEN abs(amount) WHEN -1 THEN -abs(amount) ELSE amount END AS signed,
        greatest(signed, 0)::DECIMAL(18,2) AS received,
        greatest(-signed, 0)::DECIMAL(18,2) AS paid
    FROM ledger_entries
),
-- Entries with the category under which the star files their item.
filed_entries AS (
    SELECT *, first(codigo_categoria) OVER item AS star_code, first(categoria) OVER item AS star_name
    FROM entries
    WINDOW item AS (PARTITION BY codigo_item ORDER BY row_no)
),
-- Each entry's member in every dimension, and that member's key.
entry_members AS (
    SELECT row_no, entry_date, m.dimension, m.member
    FROM (
        SELECT row_no, entry_date, unnest([
            {'dimension': 'instituicao', 'member': instituicao},
            {'dimension': 'tipo_lancamento', 'member': tipo},
            {'dimension': 'categoria', 'member': codigo_item},
            {'dimension': 'conta', 'member': conta},
            {'dimension': 'centro_custo', 'member': centro_custo},
            {'dimension': 'forma_pagamento', 'member': forma_pagamento},
            {'dimension': 'fornecedor', 'member': fornecedor},
            {'dimension': 'tempo', 'member': entry_time::VARCHAR}
        ]) AS m
        FROM entries
    )
),
members AS (
    SELECT dimension, member, min(row_no) AS row_no,
        row_number() OVER (PARTITION BY dimension ORDER BY min(row_no)) AS sk
    FROM entry_members WHERE member IS NOT NULL GROUP BY dimension, member
),
-- Snapshot rows once each and cleansed, then typed, and the entries that an id identifies.
snapshot_cells AS (
    SELECT DISTINCT instituicao, exported_at, line_no,
        $cleanse(COLUMNS(* EXCLUDE (instituicao, exported_at, line_no, received_at)))
    FROM snapshot_rows
),
snapshot_lines AS (
    SELECT *, $time(data_lancamento)::DATE AS entry_date,
        date_trunc('month', entry_date)::DATE AS month_start,
        $amount(valor) AS amount,
        CASE $sign(tipo) WHEN 1 THEN abs(amount) WHEN -1 THEN -abs(amount) ELSE amount END AS signed,
        exported_at = max(exported_at) OVER (PARTITION BY instituicao) AS is_newest,
        row_number() OVER (ORDER BY exported_at, instituicao, line_no) AS position
    FROM snapshot_cells
),
identified_entries AS (
    SELECT * FROM snapshot_lines WHERE id_lancamento <> ''
    QUALIFY row_number() OVER (PARTITION BY instituicao, exported_at, id_lancamento ORDER BY line_no) = 1
),
snapshot_pairs AS (
    SELECT *, lag(exported_at) OVER (PARTITION BY instituicao ORDER BY exported_at) AS previous_exported_at
    FROM (SELECT DISTINCT instituicao, exported_at FROM snapshot_rows)
    QUALIFY previous_exported_at IS NOT NULL
),
account_versions AS (
    SELECT row_number() OVER (ORDER BY seen_on, instituicao, account_key) AS sk_conta,
        instituicao, account_key, nome_conta, $account(nome_conta).bank AS banco,
        CASE WHEN lag(seen_on) OVER days IS NULL THEN DATE '1900-01-01' ELSE seen_on END AS valido_de,
        lead(seen_on) OVER days AS valido_ate, lead(seen_on) OVER days IS NULL AS ativo
    FROM (
        SELECT * FROM (
            SELECT instituicao, coalesce(nullif(conta, ''), 'Não Informado') AS nome_conta,
                coalesce($account(nome_conta).number, nome_conta) AS account_key, exported_at::DATE AS seen_on
            FROM snapshot_cells
            QUALIFY row_number() OVER (
                PARTITION BY instituicao, account_key, seen_on ORDER BY exported_at DESC, line_no) = 1
        )
        QUALIFY nome_conta IS DISTINCT FROM
            lag(nome_conta) OVER (PARTITION BY instituicao, account_key ORDER BY seen_on)
    )
    WINDOW days AS (PARTITION BY instituicao, account_key ORDER BY seen_on)
)

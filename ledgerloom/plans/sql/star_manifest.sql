SELECT table_name, section, num_linhas, len(string_split(colunas, ','))::INT AS num_colunas, colunas,
    TIMESTAMP '2027-01-01' AS data_processamento
FROM (
    SELECT 'dim_' || dimension AS table_name, 'dimensoes' AS section,
        count(DISTINCT member) AS num_linhas,
        'sk_' || dimension || ',' || CASE dimension
            WHEN 'categoria' THEN 'fk_categoria,codigo_categoria,descricao_categoria,codigo_item,descricao_item'
            WHEN 'tempo' THEN 'data,ano,mes,dia,trimestre,dia_semana,nome_mes,nome_dia_semana'
            ELSE dimension END AS colunas
    FROM entry_members GROUP BY dimension
    UNION ALL
    SELECT 'fato_fluxo_caixa', 'fato', count(*),
        'row_no,data,sk_instituicao,sk_tipo_lancamento,sk_categoria,fk_categoria,sk_conta,sk_centro_custo,'
        || 'sk_forma_pagamento,sk_fornecedor,sk_tempo,valor,historico,numero_documento,data_hora_coleta'
    FROM ledger_entries
)

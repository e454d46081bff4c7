WITH RECURSIVE placed AS (
    SELECT cost_center_id, 1 AS nivel
    FROM cost_centers
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT cost_center_id FROM cost_centers)
    UNION ALL
    SELECT c.cost_center_id, nivel + 1 FROM cost_centers c JOIN placed p ON c.parent_id = p.cost_center_id
),
centres AS (
    SELECT instituicao, centro_custo, min(cost_center_id) AS cost_center_id
    FROM cost_centers WHERE $present(centro_custo) IS NOT NULL GROUP BY ALL
),
sighted AS (
    SELECT *, coalesce($account(conta).number, nullif(conta, ''), 'Não Informado') AS account_key,
        coalesce(nullif(codigo_item, ''), 'NAO_ALOCADO') AS code,
        min(position) OVER (PARTITION BY instituicao) AS institution_at,
        min(position) OVER (PARTITION BY tipo) AS type_at,
        min(position) OVER (PARTITION BY code) AS item_at,
        min(position) OVER (PARTITION BY forma_pagamento) AS method_at,
        min(position) OVER (PARTITION BY origem) AS origin_at,
        min(position) OVER person AS person_at,
        min(position) OVER supplier AS supplier_at,
        min(position) OVER (PARTITION BY instituicao, centro_custo) AS centre_at,
        first(item) OVER (PARTITION BY code ORDER BY exported_at DESC, instituicao DESC, line_no)
            AS last_item,
        arg_max(pessoa, position) OVER person AS last_person,
        arg_max(fornecedor, position) OVER supplier AS last_supplier
    FROM snapshot_lines
    WINDOW person AS (PARTITION BY coalesce('#' || $id(id_pessoa), '=' || pessoa)),
        supplier AS (PARTITION BY coalesce('#' || $id(id_fornecedor), '=' || fornecedor))
)
SELECT s.instituicao, line_no, exported_at,
    dense_rank() OVER (ORDER BY institution_at) AS sk_instituicao,
    dense_rank() OVER (ORDER BY type_at) AS sk_tipo_lancamento,
    dense_rank() OVER (ORDER BY item_at) AS sk_categoria, sk_conta,
    dense_rank() OVER (ORDER BY method_at) AS sk_forma_pagamento,
    dense_rank() OVER (ORDER BY origin_at) AS sk_origem,
    dense_rank() OVER (ORDER BY person_at) AS sk_pessoa,
    dense_rank() OVER (ORDER BY supplier_at) AS sk_fornecedor,
    dense_rank() OVER (ORDER BY centre_at) AS sk_centro_custo,
    entry_date AS data, signed AS valor, coalesce(nullif(last_item, ''), 'Não Alocado') AS nome_item,
    nome_conta, coalesce(nullif(last_person, ''), 'Não Informado') AS nome_pessoa,
    coalesce(nullif(last_supplier, ''), 'Não Informado') AS nome_fornecedor, nivel
FROM sighted s
LEFT JOIN centres USING (instituicao, centro_custo)
LEFT JOIN placed USING (cost_center_id)
LEFT JOIN account_versions v ON v.instituicao = s.instituicao AND v.account_key = s.account_key
    AND if(entry_date IS NULL, ativo,
        valido_de <= entry_date AND entry_date < coalesce(valido_ate, DATE '9999-01-01'))
QUALIFY is_newest

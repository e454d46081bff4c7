WITH RECURSIVE placed AS (
    SELECT cost_center_id, 1 AS nivel, cost_center_id AS top_id
    FROM cost_centers
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT cost_center_id FROM cost_centers)
    UNION ALL
    SELECT c.cost_center_id, nivel + 1, top_id
    FROM cost_centers c JOIN placed p ON c.parent_id = p.cost_center_id
)
SELECT cost_center_id, instituicao, name AS nome_centro_custo,
    coalesce((
        SELECT arg_min(class_name, rule_id) FROM classification_rules
        WHERE rule_set = 'centro_custo' AND contains(upper($fold(name)), match_text)
    ), 'Outros') AS tipo_centro_custo,
    nivel, top_id,
    EXISTS (
        SELECT 1 FROM ledger_entries e
        WHERE e.instituicao = c.instituicao AND $present(e.centro_custo) = c.centro_custo
    ) AS ativo
FROM (SELECT *, coalesce($present(centro_custo), 'Não Alocado') AS name FROM cost_centers) c
LEFT JOIN placed USING (cost_center_id)

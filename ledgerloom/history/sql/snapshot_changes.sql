WITH newer AS (
    SELECT e.* FROM identified_entries e JOIN snapshot_pairs USING (instituicao, exported_at)
),
older AS (
    SELECT e.* REPLACE (p.exported_at AS exported_at)
    FROM identified_entries e
    JOIN snapshot_pairs p ON p.instituicao = e.instituicao AND p.previous_exported_at = e.exported_at
)
SELECT instituicao, exported_at, id_lancamento,
    CASE WHEN o.line_no IS NULL THEN 'insert' WHEN n.line_no IS NULL THEN 'delete' ELSE 'update' END
        AS change_kind,
    nullif(concat_ws(',',
        CASE WHEN o.data_lancamento <> n.data_lancamento THEN 'data_lancamento' END,
        CASE WHEN o.tipo <> n.tipo THEN 'tipo' END,
        CASE WHEN o.codigo_item <> n.codigo_item THEN 'codigo_item' END,
        CASE WHEN o.conta <> n.conta THEN 'conta' END,
        CASE WHEN o.centro_custo <> n.centro_custo THEN 'centro_custo' END,
        CASE WHEN o.fornecedor <> n.fornecedor THEN 'fornecedor' END,
        CASE WHEN o.valor <> n.valor THEN 'valor' END), '') AS changed_columns,
    o.signed AS old_amount, n.signed AS new_amount
FROM older o FULL JOIN newer n USING (instituicao, exported_at, id_lancamento)
WHERE change_kind <> 'update' OR changed_columns IS NOT NULL

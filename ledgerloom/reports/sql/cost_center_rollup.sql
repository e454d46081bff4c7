WITH RECURSIVE below(ancestor, descendant) AS (
    SELECT cost_center_id, cost_center_id FROM cost_centers
    UNION
    SELECT ancestor, cost_center_id FROM below JOIN cost_centers ON parent_id = descendant
),
own AS (
    SELECT descendant, count(*) AS entries, sum(received) AS inflow, sum(paid) AS outflow
    FROM entries e JOIN ledger_entries raw USING (row_no)
    JOIN (SELECT instituicao, centro_custo, min(cost_center_id) AS descendant FROM cost_centers GROUP BY ALL) c
        ON c.instituicao = e.instituicao AND c.centro_custo = $present(raw.centro_custo)
    GROUP BY ALL
)
SELECT ancestor AS cost_center_id,
    coalesce(sum(entries) FILTER (ancestor = descendant), 0)::BIGINT AS own_entries,
    coalesce(sum(inflow - outflow) FILTER (ancestor = descendant), 0)::DECIMAL(28,2) AS own_net,
    count(*) AS subtree_centers, coalesce(sum(entries), 0)::BIGINT AS subtree_entries,
    coalesce(sum(inflow), 0)::DECIMAL(28,2) AS subtree_inflow,
    coalesce(sum(outflow), 0)::DECIMAL(28,2) AS subtree_outflow
FROM below LEFT JOIN own USING (descendant)
GROUP BY ancestor

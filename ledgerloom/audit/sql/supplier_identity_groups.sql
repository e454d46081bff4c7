WITH RECURSIVE registered AS (
    SELECT $id(id_fornecedor) AS id, regexp_replace(cpf_cnpj, '[^0-9]', '', 'g') AS digits,
        $plain(named_supplier) AS name, paid
    FROM entries WHERE id IS NOT NULL
),
marks AS (
    SELECT id, 'tax ' || digits AS mark FROM registered
    WHERE len(digits) IN (11, 14) AND digits <> repeat(digits[1], len(digits))
    UNION
    SELECT id, 'name ' || name FROM registered WHERE name <> ''
),
links AS (SELECT DISTINCT a.id AS a, b.id AS b FROM marks a JOIN marks b USING (mark)),
reach(id, other) AS (
    SELECT DISTINCT id, id FROM registered WHERE id NOT IN (SELECT a FROM links WHERE b < a)
    UNION
    SELECT b, other FROM reach JOIN links ON a = id
)
SELECT id AS id_fornecedor, group_id, count(*) OVER (PARTITION BY group_id) AS group_ids, outflow,
    (sum(outflow) OVER (PARTITION BY group_id))::DECIMAL(28,2) AS group_outflow
FROM (SELECT id, min(other) AS group_id FROM reach GROUP BY id)
JOIN (SELECT id, sum(paid)::DECIMAL(28,2) AS outflow FROM registered GROUP BY id) USING (id)

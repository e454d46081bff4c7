WITH worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
),
followers AS (
    SELECT doc_id, item_id, place, list(word) OVER (
        PARTITION BY doc_id, item_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM (SELECT doc_id, item_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded)
),
windows AS (
    SELECT item_id, run FROM followers WHERE item_id IS NOT NULL AND (len(run) = 10 OR place = 1)
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + len(run))) AS hit
    FROM (
        SELECT doc_id, place, run[:unnest((SELECT list(DISTINCT len(run)) FROM windows))] AS run
        FROM followers WHERE doc_id IS NOT NULL
    )
    JOIN windows USING (run)
)
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(hit) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM worded WHERE doc_id IS NOT NULL)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words

WITH names AS (
    SELECT $plain(named_supplier) AS name, count(*) AS entries FROM entries WHERE len(name) >= 8 GROUP BY ALL
),
-- One edit in eight or more characters leaves the first four or the last four untouched.
candidates AS (
    SELECT a.name AS name_a, b.name AS name_b, a.entries AS entries_a, b.entries AS entries_b
    FROM names a JOIN names b ON a.name[:4] = b.name[:4] AND a.name < b.name
    WHERE abs(len(a.name) - len(b.name)) <= 1 AND levenshtein(a.name, b.name) = 1
    UNION
    SELECT a.name, b.name, a.entries, b.entries
    FROM names a JOIN names b ON a.name[-4:] = b.name[-4:] AND a.name < b.name
    WHERE abs(len(a.name) - len(b.name)) <= 1 AND levenshtein(a.name, b.name) = 1
)
SELECT * FROM candidates

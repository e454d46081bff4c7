WITH candidates AS (
    SELECT *, count(*) OVER (PARTITION BY folder) AS csv_files,
        row_number() OVER (PARTITION BY folder ORDER BY file_time DESC, object_path) AS recency
    FROM objects
    WHERE layer = 'bronze' AND ends_with(object_path, '.csv') AND size_bytes > 0
    QUALIFY recency <= 3
)
SELECT folder, coalesce(recency, 0)::INT AS recency, object_path, file_time, size_bytes,
    coalesce(recency = 1, false) AS selected, coalesce(csv_files, 0) AS csv_files,
    greatest(csv_files - 3, 0) AS older_files
FROM (SELECT DISTINCT folder FROM institutions WHERE folder IS NOT NULL)
LEFT JOIN candidates USING (folder)

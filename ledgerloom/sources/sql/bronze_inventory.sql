SELECT object_path, folder, coalesce(size_bytes, 0) AS size_bytes,
    coalesce(size_bytes, 0) / 1048576 AS size_mib, file_time, file_time_source AS time_source,
    coalesce(nullif(content_type, ''), 'N/A') AS content_type,
    row_number() OVER (PARTITION BY folder ORDER BY file_time DESC, object_path) AS recency,
    count(*) OVER (PARTITION BY folder) AS folder_files, count(*) OVER () AS total_files
FROM objects
WHERE layer = 'bronze' AND folder IN (SELECT folder FROM institutions)

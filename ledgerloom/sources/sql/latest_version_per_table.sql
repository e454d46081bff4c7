SELECT *, row_number() OVER (PARTITION BY folder ORDER BY version_ts DESC, object_path) AS load_order
FROM (
    SELECT folder, table_name, object_path, version_ts, time_source, size_bytes,
        count(*) OVER versions - 1 AS older_versions,
        (sum(size_bytes) OVER versions - size_bytes)::BIGINT AS older_bytes
    FROM gold_versions
    WHERE size_bytes > 0
    WINDOW versions AS (PARTITION BY folder, table_name)
    QUALIFY row_number() OVER (versions ORDER BY version_ts DESC, object_path) = 1
)

WITH arrivals AS (
    SELECT *, date_diff('microsecond',
        lag(file_time) OVER (PARTITION BY folder ORDER BY file_time, object_path), file_time)
        // 86400000000 AS days_since
    FROM objects WHERE layer = 'bronze' AND ends_with(object_path, '.csv') AND size_bytes > 0
)
SELECT folder, min(file_time) AS first_time, max(file_time) AS last_time, count(*) AS files,
    sum(size_bytes)::BIGINT AS total_bytes, max(days_since) FILTER (days_since >= 8) AS outage_days
FROM (
    SELECT *, count(*) FILTER (days_since >= 8) OVER (PARTITION BY folder ORDER BY file_time) AS period
    FROM arrivals
)
GROUP BY folder, period

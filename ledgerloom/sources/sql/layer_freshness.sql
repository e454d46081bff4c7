SELECT layer, folder, count(*) AS files,
    first(object_path ORDER BY file_time DESC, object_path) AS newest_path,
    max(file_time) AS newest_time,
    floor(date_diff('microsecond', newest_time, TIMESTAMP '2027-01-01') / 86400e6)::BIGINT AS age_days,
    age_days > 7 AS stale
FROM objects
WHERE size_bytes > 0 AND (ends_with(object_path, '.csv') OR ends_with(object_path, '.parquet'))
GROUP BY layer, folder

SELECT h.file_id, encoding, len(header)::INT AS header_fields,
    count(*) FILTER (len(fields) = len(header)) AS full_records,
    count(*) FILTER (len(fields) < len(header)) AS short_records,
    count(*) FILTER (len(fields) > len(header)) AS long_records,
    min(record_no) FILTER (len(fields) > len(header)) AS first_long_record
FROM export_headers h LEFT JOIN export_records r ON r.file_id = h.file_id AND record_no > 0
GROUP BY ALL

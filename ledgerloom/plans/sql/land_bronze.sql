SELECT bronze_path, file_id, instituicao, octet_length(file_bytes) AS size_bytes,
    sha256(file_bytes) AS sha256, 'bronze' AS camada, TIMESTAMP '2027-01-01' AS data_upload,
    'ledgerloom' AS origem
FROM landed_files

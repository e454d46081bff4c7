SELECT f.source_id, instituicao, file_id, f.file_name, octet_length(file_bytes) AS size_bytes, encoding
FROM files_in_force JOIN export_files f USING (file_id) JOIN export_texts USING (file_id)

SELECT source_id, record_no, file_id, instituicao, e.* EXCLUDE (file_id, source_id, record_no)
FROM export_entries e JOIN files_in_force USING (file_id)

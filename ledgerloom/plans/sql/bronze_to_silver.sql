SELECT row_number() OVER (ORDER BY source_id, record_no) AS row_no, instituicao,
    e.* EXCLUDE (file_id, source_id, record_no)
FROM export_entries e JOIN files_in_force USING (file_id)

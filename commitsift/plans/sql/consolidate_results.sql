SELECT DISTINCT * EXCLUDE (file_id, record_no, layout) FROM good_records

SELECT * FROM result_records

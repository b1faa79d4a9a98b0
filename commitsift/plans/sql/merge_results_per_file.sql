SELECT
    file_id, min(record_no) AS first_record_no, count(*) AS copies,
    * EXCLUDE (file_id, record_no, layout)
FROM good_records
GROUP BY ALL

-- The records of the pattern files with their status.
SELECT
    file_id,
    record_no,
    pattern_set,
    cells[1] AS pattern,
    CASE
        WHEN pattern = '' THEN 'empty'
        WHEN try(regexp_matches('', pattern)) IS NULL THEN 'malformed'
        WHEN row_number() OVER (PARTITION BY pattern_set, pattern ORDER BY file_id, record_no) > 1
            THEN 'repeat'
        ELSE 'ok'
    END AS pattern_status
FROM csv_records JOIN pattern_files USING (file_id)
WHERE kind = 'pattern'

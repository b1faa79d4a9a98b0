-- Result files with the pattern set in their names.
SELECT
    *,
    coalesce(nullif(regexp_extract(file_name, '_(p\d+)\.csv$', 1), ''), 'unknown') AS pattern_set
FROM result_files

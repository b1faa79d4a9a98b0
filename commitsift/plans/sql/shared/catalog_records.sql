-- The typed records of the catalog files.
SELECT
    file_id,
    record_no - 1 AS record_no,
    language,
    run_date,
    try_cast(regexp_extract(cells[1], '^\d{1,18}$') AS BIGINT) AS serial_no,
    nullif(cells[2], '') AS name,
    nullif(cells[3], '') AS description,
    try_cast(regexp_extract(cells[4], '^\d{1,18}$') AS BIGINT) AS stars,
    try_cast(regexp_extract(cells[5], '^\d{1,18}$') AS BIGINT) AS forks,
    try_strptime(
        regexp_extract(cells[6], '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ$'), '%Y-%m-%dT%H:%M:%SZ'
    ) AS last_commit,
    nullif(cells[7], '') AS repo_url,
    try_cast(regexp_extract(cells[8], '^\d{1,18}$') AS BIGINT) AS commit_number,
    serial_no IS NOT NULL AND stars IS NOT NULL AND forks IS NOT NULL AND repo_url IS NOT NULL
        AND (cells[6] = '' OR last_commit IS NOT NULL) AS is_valid
FROM csv_records JOIN dated_catalogs USING (file_id)
WHERE kind = 'catalog' AND csv_records.record_no > 1

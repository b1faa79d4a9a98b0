SELECT
    repo_url, row_number() OVER (ORDER BY stars DESC, repo_url) AS serial_no,
    name, description, stars, forks, last_commit, run_date, listed_in
FROM (
    SELECT *, count(DISTINCT file_id) OVER (PARTITION BY repo_url) AS listed_in
    FROM catalog_records
    WHERE is_valid
    QUALIFY 1 = row_number() OVER (
        PARTITION BY repo_url ORDER BY run_date DESC NULLS LAST, file_id DESC, record_no
    )
)

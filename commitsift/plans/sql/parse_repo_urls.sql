SELECT
    serial_no, repo_url, repo_owner IS NOT NULL AS is_valid, repo_owner, repo_name,
    regexp_replace(repo_name, '\.git$', '') AS project_name,
    min(serial_no) FILTER (is_valid) OVER (PARTITION BY repo_owner, repo_name) AS first_serial_no
FROM repo_catalog LEFT JOIN valid_urls USING (repo_url)

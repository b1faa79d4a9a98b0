SELECT
    repo_url, commit_hash, strftime(commit_date, '%Y-%m-%dT%H:%M:%SZ') AS commit_date_text,
    strftime(ingested_at, '%m%d%Y') AS run_stamp
FROM history

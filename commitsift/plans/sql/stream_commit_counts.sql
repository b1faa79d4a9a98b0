SELECT
    repo_url, count(*) AS commit_number,
    last(commit_hash ORDER BY commit_date, commit_hash) AS last_commit_hash,
    max(commit_date) AS last_commit_date, max(ingested_at) AS last_ingested_at
FROM history
GROUP BY repo_url

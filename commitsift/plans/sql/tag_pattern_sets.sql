SELECT
    pattern_set, repo_url, commit_hash, count(*) AS patterns_hit,
    min(pattern_id) AS first_pattern_id
FROM hits
GROUP BY ALL

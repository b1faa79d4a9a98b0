SELECT
    pattern_id, pattern_set, pattern, count(repo_url) AS hits, count(DISTINCT repo_url) AS repos,
    count(*) FILTER (is_sole) AS sole_hits, count(*) FILTER (is_first) AS first_hits
FROM message_patterns
LEFT JOIN (
    SELECT
        pattern_id, repo_url,
        count(*) OVER same_match = 1 AS is_sole,
        min(pattern_id) OVER same_match = pattern_id AS is_first
    FROM candidate_hits
    WINDOW same_match AS (PARTITION BY pattern_set, repo_url, commit_hash)
) USING (pattern_id)
GROUP BY ALL

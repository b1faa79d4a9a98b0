WITH judged AS (
    SELECT repo_url, commit_hash, message, avg(is_performance::INTEGER) > 0.5 AS verdict
    FROM history JOIN commit_reviews USING (repo_url, commit_hash)
    GROUP BY ALL
    HAVING avg(is_performance::INTEGER) <> 0.5
)
SELECT
    pattern_id, pattern_set, count(verdict) AS reviewed_hits,
    count(*) FILTER (verdict) AS confirmed_hits,
    confirmed_hits / nullif(reviewed_hits, 0) AS hit_precision,
    confirmed_hits / (SELECT nullif(count(*), 0) FROM judged WHERE verdict) AS hit_recall
FROM message_patterns LEFT JOIN judged ON regexp_matches(message, pattern)
GROUP BY pattern_id, pattern_set

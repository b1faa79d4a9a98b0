WITH counted AS (
    SELECT repo_url, commit_hash, pattern_id, count(*) OVER (PARTITION BY pattern_id) AS total
    FROM candidate_hits
)
SELECT
    a.pattern_id AS pattern_a, b.pattern_id AS pattern_b, a.total AS hits_a, b.total AS hits_b,
    count(*) AS shared_hits, count(*) / (a.total + b.total - count(*)) AS overlap
FROM counted AS a JOIN counted AS b USING (repo_url, commit_hash)
WHERE a.pattern_id < b.pattern_id
GROUP BY a.pattern_id, b.pattern_id, a.total, b.total

SELECT
    pattern_id,
    row_number() OVER (PARTITION BY pattern_id ORDER BY sha256(commit_url), repo_url)::INTEGER
        AS sample_rank,
    repo_url, commit_hash, commit_url, count(*) OVER (PARTITION BY pattern_id) AS population
FROM candidate_hits ANTI JOIN commit_reviews USING (repo_url, commit_hash)
QUALIFY sample_rank <= 20

SELECT pattern_set, commit_hash, repo_url, stars, commit_url, count(*) OVER same_hash AS copies
FROM set_matches
LEFT JOIN (SELECT html_url AS repo_url, max(stargazers_count) AS stars FROM repos GROUP BY ALL)
    USING (repo_url)
WINDOW same_hash AS (PARTITION BY pattern_set, commit_hash)
QUALIFY 1 = row_number() OVER (same_hash ORDER BY stars DESC NULLS LAST, repo_url)

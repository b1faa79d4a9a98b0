SELECT
    language, coalesce(band, 'all') AS star_band, count(DISTINCT repo_url) AS repos,
    count(DISTINCT repo_url) FILTER (pattern_set = 'p2') AS matched_repos,
    count(*) AS commit_number, count(pattern_set) AS matches, matches / commit_number AS match_rate
FROM (
    SELECT
        repo_url, pattern_set, coalesce(lower(language), 'unknown') AS language,
        CASE
            WHEN stargazers_count <= 20 THEN 'low'
            WHEN stargazers_count <= 100 THEN 'mid'
            WHEN stargazers_count <= 1000 THEN 'high'
            ELSE 'top'
        END AS band
    FROM history
    LEFT JOIN performance_matches USING (repo_url, commit_hash)
    JOIN current_repos ON html_url = repo_url
)
GROUP BY language, ROLLUP (band)

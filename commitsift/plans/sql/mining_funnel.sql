SELECT
    repo_url,
    count(commit_hash) AS commit_number,
    count(*) FILTER (len(sources) > 0) AS with_source,
    count(*) FILTER (len(sources) > 0 AND files_changed < 10) AS small,
    count(is_match) AS matched,
    matched / nullif(commit_number, 0) AS match_rate,
    rank() OVER (ORDER BY matched DESC) AS match_rank
FROM (SELECT DISTINCT repo_url FROM repo_catalog WHERE repo_url IS NOT NULL)
LEFT JOIN history USING (repo_url)
LEFT JOIN (SELECT DISTINCT repo_url, commit_hash, true AS is_match FROM set_matches)
    USING (repo_url, commit_hash)
GROUP BY repo_url

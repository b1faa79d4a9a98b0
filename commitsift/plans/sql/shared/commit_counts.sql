-- For each valid address, the commits of its owner and repository on any host.
SELECT repo_url, commit_number
FROM valid_urls
JOIN (
    SELECT repo_owner, repo_name, count(DISTINCT commit_hash) AS commit_number
    FROM commits JOIN valid_urls USING (repo_url)
    GROUP BY ALL
) USING (repo_owner, repo_name)

SELECT
    repo_id, html_url, window_start, stargazers_count,
    row_number() OVER (PARTITION BY window_start ORDER BY stargazers_count DESC, html_url, repo_id)
        AS star_rank
FROM snapshot
WHERE window_start IS NOT NULL

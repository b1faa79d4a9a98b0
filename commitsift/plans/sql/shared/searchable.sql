-- The columns that searches filter on.
SELECT repo_id, html_url, language, stargazers_count, forks_count, pushed_at, created_at, fork
FROM snapshot

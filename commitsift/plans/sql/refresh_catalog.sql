SELECT *, 'unknown' AS outcome FROM listings ANTI JOIN repos ON repo_url = html_url
UNION ALL
SELECT
    serial_no, repo.name, repo.description, stargazers_count, forks_count, pushed_at, repo_url,
    'refreshed'
FROM listings JOIN current_repos AS repo ON repo_url = html_url
UNION ALL
SELECT
    (SELECT coalesce(max(serial_no), 0) FROM repo_catalog)
        + row_number() OVER (ORDER BY window_start, stargazers_count DESC, html_url),
    name, description, stargazers_count, forks_count, pushed_at, html_url, 'added'
FROM popular SEMI JOIN current_repos USING (repo_id) ANTI JOIN repo_catalog ON repo_url = html_url
WHERE lower(language) = 'python'

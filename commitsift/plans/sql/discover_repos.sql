SELECT
    row_number() OVER (ORDER BY window_start, stargazers_count DESC, html_url, repo_id)
        AS serial_no,
    name, description, stargazers_count AS stars, forks_count AS forks, pushed_at AS last_commit,
    html_url AS repo_url, window_start
FROM popular
WHERE lower(language) = 'python'

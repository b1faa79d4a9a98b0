SELECT
    repo_id, window_start, star_rank,
    row_number() OVER (ORDER BY window_start, star_rank) AS serial_no,
    html_url AS repo_url, stargazers_count AS stars
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY window_start ORDER BY stargazers_count DESC, html_url, repo_id
    )::INTEGER AS star_rank
    FROM popular
    WHERE lower(language) = 'python'
)
WHERE star_rank <= 3

SELECT
    repo_id,
    lower(popular.language) AS language,
    row_number() OVER (
        PARTITION BY lower(popular.language) ORDER BY stargazers_count DESC, html_url, repo_id
    )::INTEGER AS star_rank,
    name, html_url AS repo_url, stargazers_count AS stars
FROM popular
WHERE popular.language IS NOT NULL
QUALIFY star_rank <= 100

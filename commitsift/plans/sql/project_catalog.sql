SELECT
    repo_id, name, description, stargazers_count AS stars, forks_count AS forks,
    pushed_at AS last_commit, html_url AS repo_url
FROM snapshot

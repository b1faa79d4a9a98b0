SELECT * REPLACE (
    nullif(name, '') AS name,
    nullif(description, '') AS description,
    date_trunc('second', last_commit) AS last_commit,
    nullif(repo_url, '') AS repo_url
)
FROM listings

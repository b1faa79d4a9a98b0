-- The typed items of good answers.
SELECT
    page_id,
    fetched_at,
    item_no::INTEGER AS item_no,
    try_cast(item ->> 'id' AS BIGINT) AS repo_id,
    item ->> 'name' AS name,
    item ->> 'description' AS description,
    try_cast(item ->> 'stargazers_count' AS BIGINT) AS stargazers_count,
    try_cast(item ->> 'forks_count' AS BIGINT) AS forks_count,
    try_cast(item ->> 'pushed_at' AS TIMESTAMP) AS pushed_at,
    item ->> 'html_url' AS html_url,
    item ->> 'language' AS language,
    try_cast(item ->> 'created_at' AS TIMESTAMP) AS created_at,
    try_cast(item ->> 'fork' AS BOOLEAN) AS fork
FROM (
    SELECT page_id, fetched_at, unnest(items) AS item, generate_subscripts(items, 1) AS item_no
    FROM answers
)

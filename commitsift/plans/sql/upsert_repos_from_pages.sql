SELECT
    repo_id, name, description, stargazers_count, forks_count, pushed_at, html_url, language,
    created_at, fork, fetched_at,
    CASE
        WHEN page_id IS NULL THEN 'kept'
        WHEN repo_id IN (SELECT repo_id FROM repos) THEN 'updated'
        ELSE 'inserted'
    END AS outcome
FROM (SELECT * FROM snapshot UNION ALL BY NAME SELECT * FROM page_items WHERE repo_id IS NOT NULL)
QUALIFY 1 = row_number() OVER (
    PARTITION BY repo_id ORDER BY fetched_at DESC, page_id DESC NULLS LAST, item_no DESC
)

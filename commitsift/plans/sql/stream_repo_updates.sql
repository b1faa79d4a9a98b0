SELECT
    repo_id, name, stargazers_count AS stars, forks_count AS forks, pushed_at AS last_commit,
    html_url AS repo_url,
    count(DISTINCT page_id) OVER repo AS sightings,
    min(fetched_at) OVER repo AS first_seen_at,
    max(fetched_at) OVER repo AS last_seen_at
FROM page_items
WHERE repo_id IS NOT NULL
WINDOW repo AS (PARTITION BY repo_id)
QUALIFY 1 = row_number() OVER (repo ORDER BY fetched_at DESC, page_id DESC, item_no DESC)

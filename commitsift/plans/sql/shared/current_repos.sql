-- The newest repository at each address.
SELECT * FROM snapshot QUALIFY repo_id = max(repo_id) OVER (PARTITION BY html_url)

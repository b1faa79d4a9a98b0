SELECT repo_url, commit_hash, commit_date FROM history SEMI JOIN repo_catalog USING (repo_url)

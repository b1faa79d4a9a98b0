-- The matches of listed repositories.
SELECT * FROM set_matches SEMI JOIN repo_catalog USING (repo_url)

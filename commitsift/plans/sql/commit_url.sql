SELECT repo_url, commit_hash, commit_url FROM history

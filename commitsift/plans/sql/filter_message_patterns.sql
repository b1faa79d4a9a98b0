SELECT DISTINCT repo_url, commit_hash, message FROM hits

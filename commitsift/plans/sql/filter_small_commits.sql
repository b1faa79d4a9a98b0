SELECT repo_url, commit_hash, files_changed FROM history WHERE files_changed < 10

SELECT repo_url, commit_hash, files_changed FROM history WHERE len(sources) > 0

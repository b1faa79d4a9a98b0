SELECT repo_url, commit_hash, message, commit_date, files_changed, len(sources) AS source_files
FROM candidates

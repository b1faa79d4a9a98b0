SELECT
    repo_url, commit_hash, project_name, commit_url, additions, deletions, lines_changed,
    files_changed
FROM history

SELECT
    project_name, commit_url, commit_hash, message, commit_date, author_name, additions, deletions,
    lines_changed, files_changed
FROM history

SELECT
    pattern_set, repo_url, commit_hash, project_name, commit_url, message, commit_date,
    author_name, additions, deletions, lines_changed, files_changed
FROM listed_matches

SELECT
    pattern_set, repo_url, commit_hash, commit_url, additions, deletions, lines_changed,
    files_changed
FROM listed_matches ANTI JOIN good_records USING (repo_url, commit_hash)

SELECT
    pattern_set, repo_url, commit_hash, commit_url, additions, deletions, lines_changed,
    files_changed
FROM draft_matches JOIN candidates USING (repo_url, commit_hash)
WHERE repo_url IN (SELECT cells[7] FROM csv_records WHERE kind = 'catalog' AND record_no > 1)

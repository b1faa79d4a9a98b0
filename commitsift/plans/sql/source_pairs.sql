SELECT
    repo_url, commit_hash, path, regexp_extract(path, '[^/]*$') AS file_name,
    string_agg(DISTINCT pattern_set, ',' ORDER BY pattern_set) AS pattern_sets,
    source_before, source_after
FROM set_matches JOIN file_versions USING (repo_url, commit_hash)
WHERE read_error IS NULL AND list_contains([f.path FOR f IN sources], path)
GROUP BY ALL

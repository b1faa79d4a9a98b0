-- Each candidate with each drafted set that it matches.
SELECT DISTINCT pattern_set, repo_url, commit_hash
FROM candidates
JOIN draft_records ON regexp_matches(message, CASE pattern_status WHEN 'ok' THEN pattern END)

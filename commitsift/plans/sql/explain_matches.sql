SELECT
    pattern_set, repo_url, commit_hash, pattern_id, pattern,
    len(string_split(
        regexp_replace(message, '(?:' || pattern || ')(?s:.*)', ''), chr(10)
    ))::INTEGER AS line_no,
    string_split(message, chr(10))[line_no] AS line_text
FROM candidate_hits
QUALIFY pattern_id = min(pattern_id) OVER (PARTITION BY pattern_set, repo_url, commit_hash)

SELECT
    pattern_set, repo_url, commit_hash,
    CASE
        WHEN bool_or(regexp_matches(message, pattern)) THEN NULL
        WHEN bool_or(regexp_matches(message, pattern, 'i')) THEN 'case'
        WHEN bool_or(regexp_matches(replace(message, chr(10), ' '), pattern)) THEN 'line_break'
        WHEN bool_or(regexp_matches(replace(message, chr(10), ' '), pattern, 'i')) THEN 'both'
    END AS reason,
    split_part(message, chr(10), 1) AS subject
FROM candidates CROSS JOIN message_patterns
GROUP BY pattern_set, repo_url, commit_hash, message
HAVING reason IS NOT NULL

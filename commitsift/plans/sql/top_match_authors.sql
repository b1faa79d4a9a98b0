SELECT
    pattern_set,
    translate(trim(author_name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        AS author,
    row_number() OVER (
        PARTITION BY pattern_set ORDER BY count(DISTINCT commit_hash) DESC, author
    )::INTEGER AS author_rank,
    count(DISTINCT commit_hash) AS matches, count(DISTINCT repo_url) AS repos,
    min(commit_date) AS first_match_date, max(commit_date) AS last_match_date
FROM set_matches
WHERE author <> ''
GROUP BY pattern_set, author
QUALIFY author_rank <= 20

WITH entries AS (
    SELECT repo_url, commit_hash, pattern_set = 'p2' AS is_match, unnest(history.sources) AS entry
    FROM history LEFT JOIN performance_matches USING (repo_url, commit_hash)
), totals AS (
    SELECT
        repo_url, entry.path,
        count(DISTINCT commit_hash) FILTER (is_match) AS matches,
        count(DISTINCT commit_hash) AS all_commits,
        sum(coalesce(entry.additions, 0) + coalesce(entry.deletions, 0)) FILTER (is_match)::BIGINT
            AS match_lines
    FROM entries
    GROUP BY ALL
)
SELECT
    repo_url, path,
    row_number() OVER (PARTITION BY repo_url ORDER BY matches DESC, match_lines DESC, path)::INTEGER
        AS file_rank,
    matches, all_commits, match_lines
FROM totals
WHERE matches > 0
QUALIFY file_rank <= 5

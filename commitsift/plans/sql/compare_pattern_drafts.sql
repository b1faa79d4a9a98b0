WITH drafts AS (
    SELECT pattern_set AS draft_set, count(commit_hash) AS drafted
    FROM (SELECT DISTINCT pattern_set FROM pattern_files)
    LEFT JOIN draft_matches USING (pattern_set)
    GROUP BY ALL
), in_use AS (
    SELECT pattern_set AS current_set, count(commit_hash) AS found
    FROM set_names LEFT JOIN set_matches USING (pattern_set)
    GROUP BY ALL
), common AS (
    SELECT draft.pattern_set AS draft_set, used.pattern_set AS current_set, count(*) AS in_both
    FROM draft_matches AS draft JOIN set_matches AS used USING (repo_url, commit_hash)
    GROUP BY ALL
)
SELECT
    draft_set, current_set, drafted - coalesce(in_both, 0) AS gained, coalesce(in_both, 0) AS kept,
    found - kept AS lost
FROM drafts CROSS JOIN in_use LEFT JOIN common USING (draft_set, current_set)

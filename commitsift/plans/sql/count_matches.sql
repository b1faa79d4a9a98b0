SELECT
    pattern_set, count(commit_hash) AS matches, count(DISTINCT repo_url) AS repos,
    count(*) FILTER (set_count > 1) AS also_in_other_sets,
    coalesce(sum(lines_changed), 0)::BIGINT AS lines_changed
FROM set_names
LEFT JOIN (
    SELECT *, count(*) OVER (PARTITION BY repo_url, commit_hash) AS set_count FROM listed_matches
) USING (pattern_set)
GROUP BY pattern_set

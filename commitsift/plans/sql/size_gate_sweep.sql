SELECT
    pattern_set, file_limit,
    count(*) FILTER (files_changed < file_limit) AS matches,
    coalesce(sum(lines_changed) FILTER (files_changed < file_limit), 0)::BIGINT AS lines_changed,
    matches / nullif(count(commit_hash), 0) AS kept_share
FROM (SELECT pattern_set, unnest([2, 5, 10, 20, 50, 100]) AS file_limit FROM set_names)
LEFT JOIN (
    SELECT DISTINCT pattern_set, repo_url, commit_hash, files_changed, lines_changed
    FROM hits
    WHERE len(sources) > 0
) USING (pattern_set)
GROUP BY pattern_set, file_limit

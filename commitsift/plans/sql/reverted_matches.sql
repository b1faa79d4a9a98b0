WITH mentions AS (
    SELECT
        repo_url, commit_hash AS revert_hash, commit_date AS revert_date,
        unnest(regexp_extract_all(message, 'This reverts commit ([0-9a-f]+)', 1)) AS named
    FROM history
)
SELECT
    pattern_set, repo_url, commit_hash, count(DISTINCT revert_hash) AS reverts,
    first(revert_hash ORDER BY revert_date, revert_hash) AS revert_hash,
    date_sub('second', commit_date, min(revert_date)) AS seconds_to_revert
FROM set_matches JOIN mentions USING (repo_url)
WHERE length(named) BETWEEN 7 AND 40 AND starts_with(commit_hash, named)
    AND revert_hash <> commit_hash
GROUP BY pattern_set, repo_url, commit_hash, commit_date

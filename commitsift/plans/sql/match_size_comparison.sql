SELECT
    coalesce(pattern_set, '(none)') AS commit_group,
    count(*) AS commit_number,
    avg(files_changed) AS mean_files,
    avg(lines_changed) AS mean_lines,
    list_sort(list(lines_changed))[(commit_number + 1) // 2] AS median_lines,
    list_sort(list(lines_changed))[(9 * commit_number + 9) // 10] AS p90_lines,
    max(lines_changed) AS max_lines,
    count(*) FILTER (deletions > additions) AS shrinking
FROM candidates
LEFT JOIN (SELECT pattern_set, repo_url, commit_hash FROM set_matches) USING (repo_url, commit_hash)
GROUP BY commit_group

SELECT
    file_id, file_name, labelled_results.pattern_set, strlen(content) AS size_bytes,
    coalesce(headers, 0) AS header_records,
    count(*) FILTER (layout = 'legacy') AS legacy_records,
    count(*) FILTER (layout = 'full') AS full_records,
    count(*) FILTER (layout = 'bad') AS bad_records,
    count(DISTINCT commit_url) AS distinct_commits,
    count(DISTINCT repo_url) AS distinct_repos
FROM labelled_results
LEFT JOIN result_records USING (file_id)
LEFT JOIN (
    SELECT file_id, count(*) AS headers
    FROM csv_records
    WHERE kind = 'result' AND cells[1] = 'Project Name'
    GROUP BY ALL
) USING (file_id)
GROUP BY ALL

SELECT *, sum(matches) OVER (PARTITION BY pattern_set ORDER BY serial_no)::BIGINT AS running_total
FROM (
    SELECT pattern_set, serial_no, repo_url, count(commit_hash) FILTER (is_first) AS matches
    FROM (
        SELECT *, serial_no = min(serial_no) OVER (PARTITION BY repo_url) AS is_first
        FROM repo_catalog CROSS JOIN set_names
    )
    LEFT JOIN set_matches USING (pattern_set, repo_url)
    GROUP BY ALL
)

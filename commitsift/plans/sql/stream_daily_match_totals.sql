SELECT
    pattern_set, commit_date::DATE AS commit_day, count(*) AS matches,
    sum(lines_changed)::BIGINT AS lines_changed,
    count(*) FILTER (ingested_at > commit_date + INTERVAL 24 HOUR) AS late_matches
FROM set_matches
GROUP BY ALL

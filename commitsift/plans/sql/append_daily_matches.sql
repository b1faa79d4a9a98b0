SELECT
    ingested_at::DATE AS run_date, pattern_set, strftime(ingested_at, '%m%d%Y') AS run_stamp,
    count(*) AS matches, count(DISTINCT repo_url) AS repos,
    sum(lines_changed)::BIGINT AS lines_changed
FROM set_matches
GROUP BY ALL

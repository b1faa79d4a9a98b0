WITH months AS (
    SELECT
        pattern_set, date_trunc('month', candidates.commit_date)::DATE AS month_start,
        count(*) AS candidates, count(set_matches.commit_url) AS matches
    FROM candidates CROSS JOIN set_names
    LEFT JOIN set_matches USING (pattern_set, repo_url, commit_hash)
    GROUP BY ALL
)
SELECT
    *, matches / candidates AS match_rate,
    sum(matches) OVER last_year / sum(candidates) OVER last_year AS trailing_rate
FROM months
WINDOW last_year AS (
    PARTITION BY pattern_set ORDER BY month_start RANGE INTERVAL 11 MONTH PRECEDING
)

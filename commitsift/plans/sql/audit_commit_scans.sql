WITH absent AS (
    SELECT repo_url, unnest(parents) AS parent FROM commits
    EXCEPT
    SELECT repo_url, commit_hash FROM commits
)
SELECT
    repo_url,
    count(*) AS commit_number,
    (SELECT count(*) FROM commits WHERE commits.repo_url = history.repo_url) - count(*)
        AS replayed_rows,
    count(*) FILTER (message IS NULL OR message = '') AS no_message,
    count(*) FILTER (files IS NULL) AS no_diff,
    count(*) FILTER (year(commit_date) < 1980 OR commit_date > ingested_at) AS bad_clock,
    count(*) FILTER (len(parents) = 0) AS root_commits,
    (SELECT count(parent) FROM absent WHERE absent.repo_url = history.repo_url) AS missing_parents
FROM history
GROUP BY repo_url

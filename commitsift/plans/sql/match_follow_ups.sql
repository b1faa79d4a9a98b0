WITH watched AS (
    SELECT repo_url, commit_hash, commit_date, unnest([f.path FOR f IN sources]) AS path
    FROM performance_matches
), touches AS (
    SELECT repo_url, commit_hash, commit_date, unnest([f.path FOR f IN files]) AS path FROM history
)
SELECT
    watched.repo_url, watched.commit_hash, count(DISTINCT touches.commit_hash) AS follow_ups,
    first(touches.commit_hash ORDER BY touches.commit_date, touches.commit_hash) AS first_hash,
    date_sub('second', watched.commit_date, min(touches.commit_date)) AS seconds_to_first
FROM watched
LEFT JOIN touches ON touches.repo_url = watched.repo_url AND touches.path = watched.path
    AND touches.commit_date > watched.commit_date
    AND touches.commit_date <= watched.commit_date + INTERVAL 720 HOUR
GROUP BY watched.repo_url, watched.commit_hash, watched.commit_date

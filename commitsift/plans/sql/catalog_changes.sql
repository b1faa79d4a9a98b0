WITH firsts AS (
    SELECT *
    FROM catalog_records
    WHERE is_valid
    QUALIFY record_no = min(record_no) OVER (PARTITION BY file_id, repo_url)
), runs AS (
    SELECT file_id, folder, lag(file_id) OVER (
        PARTITION BY folder ORDER BY run_date NULLS FIRST, file_id
    ) AS previous_file_id
    FROM dated_catalogs
), earlier AS (
    SELECT runs.file_id, firsts.* EXCLUDE (file_id)
    FROM runs JOIN firsts ON firsts.file_id = previous_file_id
)
SELECT
    file_id, repo_url, folder, previous_file_id,
    CASE WHEN earlier.stars IS NULL THEN 'added' WHEN later.stars IS NULL THEN 'removed'
        ELSE 'changed'
    END AS change_type,
    earlier.stars AS stars_before, later.stars AS stars_after,
    earlier.last_commit AS last_commit_before, later.last_commit AS last_commit_after
FROM earlier FULL JOIN firsts AS later USING (file_id, repo_url) JOIN runs USING (file_id)
WHERE previous_file_id IS NOT NULL
    AND (earlier.stars, earlier.forks, earlier.last_commit)
        IS DISTINCT FROM (later.stars, later.forks, later.last_commit)

WITH winners AS (
    SELECT good_records.*, layout = 'full' AS is_full
    FROM good_records JOIN result_files USING (file_id)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY pattern_set, repo_url, commit_hash
        ORDER BY is_full DESC, collected_at DESC, file_id DESC, record_no DESC
    )
)
SELECT
    pattern_set, repo_url, commit_hash,
    CASE WHEN is_full THEN 'file' WHEN ingested_at IS NOT NULL THEN 'history' ELSE 'missing'
    END AS filled_from,
    if(is_full, winners.message, history.message) AS message,
    if(is_full, winners.commit_date, history.commit_date) AS commit_date,
    if(is_full, winners.author_name, history.author_name) AS author_name,
    winners.additions, winners.deletions, winners.lines_changed, winners.files_changed
FROM winners LEFT JOIN history USING (repo_url, commit_hash)

-- The typed records of the result files, without headers.
WITH numbered AS (
    SELECT
        file_id,
        row_number() OVER (PARTITION BY file_id ORDER BY record_no)::INTEGER AS record_no,
        len(cells) = 6 OR cells[7:] = ['', '', '', ''] AS is_legacy,
        CASE WHEN is_legacy THEN cells[1:2] || ['', '', '', ''] || cells[3:6] ELSE cells
        END AS aligned
    FROM csv_records
    WHERE kind = 'result' AND cells[1] <> 'Project Name'
), checked AS (
    SELECT
        *,
        CASE WHEN len(aligned) = 10
            AND list_bool_and([regexp_full_match(cell, '\d{1,18}') FOR cell IN aligned[7:10]])
            AND regexp_matches(aligned[2], '/commit/[0-9a-f]{40}$')
            THEN [nullif(cell, '') FOR cell IN aligned]
        END AS good
    FROM numbered
)
SELECT
    file_id,
    record_no,
    CASE WHEN good IS NULL THEN 'bad' WHEN is_legacy THEN 'legacy' ELSE 'full' END AS layout,
    pattern_set,
    regexp_replace(good[2], '/commit/[0-9a-f]{40}$', '') AS repo_url,
    right(good[2], 40) AS commit_hash,
    good[1] AS project_name,
    good[2] AS commit_url,
    good[4] AS message,
    try_strptime(
        regexp_extract(good[5], '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ$'), '%Y-%m-%dT%H:%M:%SZ'
    ) AS commit_date,
    good[6] AS author_name,
    good[7]::BIGINT AS additions,
    good[8]::BIGINT AS deletions,
    good[9]::BIGINT AS lines_changed,
    good[10]::BIGINT AS files_changed
FROM checked JOIN labelled_results USING (file_id)

-- Each commit once, with its derived cells.
SELECT
    * REPLACE (
        make_timestamp(epoch_us(commit_date)) AS commit_date,
        make_timestamp(epoch_us(ingested_at)) AS ingested_at
    ),
    regexp_replace(regexp_extract(repo_url, '([^/]+)/*$', 1), '\.git$', '') AS project_name,
    repo_url || '/commit/' || commit_hash AS commit_url,
    len(files) AS files_changed,
    CASE WHEN files IS NOT NULL THEN coalesce(list_sum([f.additions FOR f IN files]), 0)
    END::BIGINT AS additions,
    CASE WHEN files IS NOT NULL THEN coalesce(list_sum([f.deletions FOR f IN files]), 0)
    END::BIGINT AS deletions,
    additions + deletions AS lines_changed,
    [f FOR f IN files IF regexp_matches(f.path, '\.(cu|cuh|c|h|cpp|hpp)$')] AS sources
FROM (SELECT DISTINCT * FROM commits)

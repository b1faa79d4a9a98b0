SELECT
    repo_url, commit_hash, files_changed, lines_changed,
    count(*) FILTER (is_source) AS source_files,
    coalesce(sum(lines) FILTER (is_source), 0)::BIGINT AS source_lines,
    count(*) FILTER (is_python) AS python_files,
    coalesce(sum(lines) FILTER (is_python), 0)::BIGINT AS python_lines,
    source_lines / nullif(lines_changed, 0) AS source_ratio,
    python_lines / nullif(lines_changed, 0) AS python_ratio
FROM (
    SELECT
        *,
        coalesce(entry.additions, 0) + coalesce(entry.deletions, 0) AS lines,
        regexp_matches(entry.path, '\.(cu|cuh|c|h|cpp|hpp)$') AS is_source,
        ends_with(entry.path, '.py') AS is_python
    FROM (
        SELECT *, unnest(files) AS entry
        FROM candidates SEMI JOIN set_matches USING (repo_url, commit_hash)
    )
)
GROUP BY repo_url, commit_hash, files_changed, lines_changed

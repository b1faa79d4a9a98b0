WITH readable AS (
    SELECT DISTINCT *
    FROM file_versions
    WHERE read_error IS NULL AND regexp_matches(path, '\.(cu|cuh|c|h|cpp|hpp)$')
), signed AS (
    SELECT repo_url, commit_hash, path, unnest(string_split(source_before, chr(10))) AS raw, -1 AS n
    FROM readable
    UNION ALL
    SELECT repo_url, commit_hash, path, unnest(string_split(source_after, chr(10))), 1 FROM readable
), differences AS (
    SELECT
        repo_url, commit_hash, path, regexp_replace(raw, '\r$', '') AS line,
        regexp_matches(lower(regexp_replace(raw, '[^A-Za-z]', ' ', 'g')),
            'mutex|atomic|barrier|thread') AS has_keyword,
        abs(sum(n)) AS changed
    FROM signed
    WHERE line <> ''
    GROUP BY ALL
)
SELECT
    repo_url, commit_hash,
    count(DISTINCT path) AS files_read,
    coalesce(sum(changed), 0)::BIGINT AS changed_lines,
    coalesce(sum(changed) FILTER (has_keyword), 0)::BIGINT AS keyword_lines,
    count(DISTINCT path) FILTER (has_keyword AND changed > 0) AS keyword_files,
    keyword_lines / nullif(changed_lines, 0) AS keyword_ratio
FROM readable LEFT JOIN differences USING (repo_url, commit_hash, path)
GROUP BY repo_url, commit_hash

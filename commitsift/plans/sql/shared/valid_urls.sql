-- Owner and repository of every valid address that is listed or scanned.
SELECT repo_url, pieces[1] AS repo_owner, pieces[2] AS repo_name
FROM (
    SELECT
        repo_url,
        regexp_extract(repo_url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]+(/[^?#]*)', 1) AS path,
        string_split(trim(path, '/'), '/') AS pieces
    FROM (SELECT repo_url FROM repo_catalog UNION SELECT repo_url FROM commits)
    WHERE NOT regexp_matches(repo_url, '[\s\v\x{85}\pZ]')
)
WHERE len(pieces) = 2

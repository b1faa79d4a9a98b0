WITH RECURSIVE entries AS (
    SELECT repo_url, unnest(files) AS entry FROM commits
), links AS (
    SELECT repo_url, entry.path AS name, entry.old_path AS other_name FROM entries
    UNION
    SELECT repo_url, entry.old_path, entry.path FROM entries
), touched AS (
    SELECT repo_url, commit_hash, unnest([f.path FOR f IN files]) AS path FROM performance_matches
), reached AS (
    SELECT repo_url, path, path AS name FROM touched
    UNION
    SELECT repo_url, path, other_name FROM reached JOIN links USING (repo_url, name)
), lineages AS (
    SELECT repo_url, path, min(name) AS lineage_path, count(name) AS path_count
    FROM reached
    GROUP BY ALL
)
SELECT repo_url, lineage_path, path_count, count(DISTINCT commit_hash) AS matches
FROM touched JOIN lineages USING (repo_url, path)
GROUP BY ALL

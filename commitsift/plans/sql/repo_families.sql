WITH RECURSIVE links AS (
    SELECT DISTINCT one.repo_url, other.repo_url AS neighbour
    FROM commits AS one JOIN commits AS other USING (commit_hash)
), reached AS (
    SELECT * FROM links
    UNION
    SELECT reached.repo_url, links.neighbour
    FROM reached JOIN links ON links.repo_url = reached.neighbour
), holdings AS (
    SELECT *, count(*) OVER (PARTITION BY commit_hash) > 1 AS is_shared
    FROM history
    JOIN (SELECT repo_url, min(neighbour) AS family_url FROM reached GROUP BY ALL) USING (repo_url)
)
SELECT DISTINCT
    repo_url, family_url,
    count(DISTINCT repo_url) OVER (PARTITION BY family_url) AS family_size,
    count(DISTINCT commit_hash) OVER (PARTITION BY family_url) AS family_commits,
    count(*) FILTER (is_shared) OVER (PARTITION BY repo_url) AS shared_commits
FROM holdings

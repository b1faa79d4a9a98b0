SELECT
    repo_url,
    count(serial_no) AS listings,
    count(DISTINCT scanned_hash) AS scanned_commits,
    count(bundle) AS bundles,
    count(DISTINCT result_hash) AS result_commits,
    CASE
        WHEN listings = 0 THEN 'unlisted'
        WHEN result_commits > 0 THEN 'has_results'
        WHEN scanned_commits > 0 THEN 'scanned'
        WHEN bundles > 0 THEN 'mirrored'
        ELSE 'missing'
    END AS coverage
FROM (
    SELECT repo_url, serial_no FROM repo_catalog
    UNION ALL BY NAME SELECT repo_url, commit_hash AS scanned_hash FROM commits
    UNION ALL BY NAME SELECT repo_url, bundle FROM repo_bundles
    UNION ALL BY NAME SELECT repo_url, commit_hash AS result_hash FROM good_records
)
WHERE repo_url IS NOT NULL
GROUP BY repo_url

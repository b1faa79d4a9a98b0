SELECT
    serial_no,
    row_number() OVER (ORDER BY serial_no) AS list_position,
    ((list_position - 1) * 9 // count(*) OVER ())::INTEGER AS shard,
    name, repo_url
FROM repo_catalog

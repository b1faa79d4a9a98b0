-- The catalog with UTC wall-clock times.
SELECT * REPLACE (make_timestamp(epoch_us(last_commit)) AS last_commit) FROM repo_catalog

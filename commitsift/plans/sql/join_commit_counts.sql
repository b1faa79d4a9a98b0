SELECT serial_no, repo_url, commit_number
FROM repo_catalog LEFT JOIN commit_counts USING (repo_url)

SELECT serial_no, repo_url FROM repo_catalog

SELECT serial_no, repo_url, row_number() OVER (ORDER BY serial_no) AS new_serial_no
FROM repo_catalog

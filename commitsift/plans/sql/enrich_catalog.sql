SELECT listings.*, commit_number FROM listings LEFT JOIN commit_counts USING (repo_url)

SELECT * FROM searchable WHERE stargazers_count > 20

SELECT * FROM searchable WHERE forks_count > 0

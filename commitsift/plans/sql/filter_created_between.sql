SELECT * FROM searchable WHERE year(created_at) = 2020

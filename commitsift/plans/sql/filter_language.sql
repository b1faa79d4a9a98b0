SELECT * FROM searchable WHERE lower(language) = 'python'

SELECT * FROM searchable WHERE pushed_at::DATE > DATE '2010-01-01'

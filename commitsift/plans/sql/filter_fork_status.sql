SELECT * FROM searchable WHERE NOT fork

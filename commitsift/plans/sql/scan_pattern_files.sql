SELECT * FROM draft_records

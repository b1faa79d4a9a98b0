-- Each candidate with each set that it matches.
SELECT DISTINCT * EXCLUDE (pattern_id, pattern) FROM candidate_hits

-- The matches of the performance set.
SELECT * FROM set_matches WHERE pattern_set = 'p2'

-- Every pattern set in use.
SELECT DISTINCT pattern_set FROM message_patterns

-- Each commit of any kind with each pattern that occurs in its message.
SELECT * FROM history JOIN message_patterns ON regexp_matches(message, pattern)

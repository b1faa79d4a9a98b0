-- Each candidate with each pattern that occurs in its message.
SELECT * FROM hits WHERE files_changed < 10 AND len(sources) > 0

-- Small commits that touch a source file.
SELECT * FROM history WHERE files_changed < 10 AND len(sources) > 0

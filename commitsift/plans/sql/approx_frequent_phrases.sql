WITH message_lines AS (
    SELECT commit_url, unnest(string_split(message, chr(10))) AS line FROM performance_matches
), line_words AS (
    SELECT commit_url, regexp_extract_all(line, '[A-Za-z]{3,}') AS words FROM message_lines
), phrases AS (
    SELECT
        commit_url,
        unnest([lower(words[i] || ' ' || words[i + 1]) FOR i IN range(1, len(words))]) AS phrase
    FROM line_words
)
SELECT phrase, count(DISTINCT commit_url) AS approx_matches
FROM phrases
GROUP BY phrase
HAVING 100 * approx_matches >= (SELECT count(*) FROM performance_matches)

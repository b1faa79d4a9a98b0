WITH numbered AS (
    SELECT
        html_url AS repo_url, stargazers_count AS stars,
        row_number() OVER (ORDER BY window_start, stars DESC, html_url, repo_id) AS serial_no
    FROM popular
    WHERE lower(language) = 'cuda'
), firsts AS (
    SELECT * FROM numbered QUALIFY serial_no = min(serial_no) OVER (PARTITION BY repo_url)
)
SELECT
    pattern_set, repo_url, commit_hash, serial_no, stars, commit_number, commit_url, lines_changed,
    files_changed
FROM set_matches JOIN firsts USING (repo_url) LEFT JOIN commit_counts USING (repo_url)

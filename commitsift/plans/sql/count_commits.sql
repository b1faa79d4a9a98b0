SELECT
    repo_url, count(*) AS commit_number, least(count(*), 30) AS first_page_number,
    count(*) FILTER (len(parents) >= 2) AS merge_commits, count(DISTINCT author_name) AS authors,
    min(commit_date) AS first_commit_date, max(commit_date) AS last_commit_date
FROM history
GROUP BY repo_url

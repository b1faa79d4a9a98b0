SELECT
    crawl_id,
    row_number() OVER (PARTITION BY crawl_id ORDER BY window_start, page_no, item_no) AS serial_no,
    name, description, stargazers_count AS stars, forks_count AS forks, pushed_at AS last_commit,
    html_url AS repo_url, counting_pages.language, window_start
FROM counting_pages JOIN page_items USING (page_id)

-- The last good answer to each request.
SELECT *
FROM answers
WHERE is_good
QUALIFY page_id = max(page_id) OVER (PARTITION BY crawl_id, window_start, page_no)

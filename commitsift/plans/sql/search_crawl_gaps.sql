WITH RECURSIVE followed AS (
    SELECT DISTINCT crawl_id, window_start, 0 AS page_no, true AS has_next, 0::BIGINT AS found
    FROM search_pages
    UNION ALL
    SELECT crawl_id, window_start, page.page_no, page.has_next, len(page.items)
    FROM followed JOIN counting_pages AS page USING (crawl_id, window_start)
    WHERE followed.has_next AND page.page_no = followed.page_no + 1
), walks AS (
    SELECT
        crawl_id, window_start,
        NOT bool_and(has_next) AS is_complete,
        CASE WHEN NOT is_complete THEN max(page_no) + 1 END AS resume_page,
        sum(found)::BIGINT AS items_found
    FROM followed
    GROUP BY crawl_id, window_start
)
SELECT walks.*, count(*) AS requests, count(*) FILTER (NOT is_good) AS failed_requests
FROM walks JOIN answers USING (crawl_id, window_start)
GROUP BY ALL

SELECT crawl_id, window_start, page_no, page_id, item_no, repo_id, html_url
FROM search_pages JOIN page_items USING (page_id)

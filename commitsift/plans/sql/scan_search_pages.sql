SELECT page_id, 0 AS item_no, CASE status_code WHEN 200 THEN 'json' ELSE 'http' END AS error_kind
FROM answers
WHERE NOT is_good
UNION ALL BY NAME
SELECT * EXCLUDE (fetched_at) FROM page_items

-- Search answers with their items as a list of JSON values.
SELECT
    * REPLACE (make_timestamp(epoch_us(fetched_at)) AS fetched_at),
    coalesce(status_code = 200 AND try(json_type(body)) = 'OBJECT', false) AS is_good,
    json_extract(CASE WHEN is_good THEN body ELSE '{}' END, '$.items[*]') AS items
FROM search_pages

SELECT
    CASE
        WHEN created_day < DATE '2010-01-01' THEN 'too_old'
        WHEN created_day >= DATE '2024-03-31' - INTERVAL 6 MONTH THEN 'too_young'
        WHEN window_start IS NULL THEN 'partial_window'
        ELSE 'covered'
    END AS standing,
    count(*) AS repos, min(created_day) AS first_day, max(created_day) AS last_day
FROM snapshot
GROUP BY standing

WITH windows AS (
    SELECT
        range::INTEGER AS window_no,
        DATE '2010-01-01' + 15 * window_no AS window_start,
        least(window_start + 14, DATE '2023-09-29') AS window_end
    FROM range(335)
), counted AS (
    SELECT windows.*, count(repo_id) AS repos
    FROM windows
    LEFT JOIN snapshot ON created_day BETWEEN windows.window_start AND window_end
        AND lower(language) = 'python' AND stargazers_count > 20 AND forks_count > 0 AND NOT fork
        AND pushed_at::DATE > DATE '2010-01-01'
    GROUP BY ALL
)
SELECT
    window_no, window_start, window_end,
    window_end - window_start < 14 AS is_partial,
    window_start || '..' || window_end AS created_range,
    repos,
    greatest((repos + 99) // 100, 1) AS pages,
    (1 + sum(repos) OVER (ORDER BY window_no) - repos)::BIGINT AS first_serial_no
FROM counted

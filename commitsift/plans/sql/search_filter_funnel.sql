SELECT
    coalesce(lower(language), 'unknown') AS language,
    count(*) AS repos,
    count(*) FILTER (is_original) AS not_forks,
    count(*) FILTER (is_starred) AS starred,
    count(*) FILTER (is_forked) AS forked,
    count(*) FILTER (is_pushed) AS pushed,
    count(window_start) FILTER (is_pushed) AS in_windows
FROM (
    SELECT
        *,
        NOT fork AS is_original,
        is_original AND stargazers_count > 20 AS is_starred,
        is_starred AND forks_count > 0 AS is_forked,
        is_forked AND pushed_at::DATE > DATE '2010-01-01' AS is_pushed
    FROM snapshot
)
GROUP BY 1

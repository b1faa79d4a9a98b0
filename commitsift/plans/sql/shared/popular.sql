-- Repositories of any language that pass the default search.
SELECT *
FROM snapshot
WHERE stargazers_count > 20 AND forks_count > 0 AND NOT fork
    AND pushed_at::DATE > DATE '2010-01-01' AND window_start IS NOT NULL

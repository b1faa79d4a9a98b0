SELECT 'default' AS search_name, *
FROM searchable
WHERE lower(language) = 'python' AND stargazers_count > 20 AND forks_count > 0
    AND pushed_at::DATE > DATE '2010-01-01' AND NOT fork
UNION ALL
SELECT 'recent', *
FROM searchable
WHERE lower(language) = 'python' AND stargazers_count > 100 AND forks_count > 10
    AND pushed_at::DATE > DATE '2023-01-01' AND NOT fork
UNION ALL
SELECT 'cuda_window', *
FROM searchable
WHERE lower(language) = 'cuda' AND created_at::DATE BETWEEN DATE '2020-03-24' AND DATE '2020-04-07'
UNION ALL
SELECT 'forks_only', * FROM searchable WHERE fork AND stargazers_count > 0

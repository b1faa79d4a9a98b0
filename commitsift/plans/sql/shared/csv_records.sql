-- The cells of every record of the catalog, result and pattern files.
SELECT
    kind,
    file_id,
    row_number() OVER (PARTITION BY kind, file_id ORDER BY place)::INTEGER AS record_no,
    [
        replace(regexp_extract(cell, '^"((?:[^"]|"")*)', 1), '""', '"')
            || regexp_replace(cell, '^"(?:[^"]|"")*"?', '')
        FOR cell IN regexp_extract_all(',' || record, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1)
    ] AS cells
FROM (
    SELECT kind, file_id, unnest(records) AS record, generate_subscripts(records, 1) AS place
    FROM (
        SELECT
            kind,
            file_id,
            regexp_extract_all(
                content,
                '((?:"(?:[^"]|"")*"?)?[^,\n]*?(?:,(?:"(?:[^"]|"")*"?)?[^,\n]*?)*)(?:\r?\n|$)',
                1
            ) AS records
        FROM (
            SELECT 'catalog' AS kind, file_id, content FROM catalog_files
            UNION ALL SELECT 'result', file_id, content FROM result_files
            UNION ALL SELECT 'pattern', file_id, content FROM pattern_files
        )
    )
)
WHERE record <> ''

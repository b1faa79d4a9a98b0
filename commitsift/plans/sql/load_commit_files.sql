SELECT
    repo_url, commit_hash, entry_no::INTEGER AS entry_no, commit_date,
    entry.path, entry.old_path, entry.change_type,
    regexp_extract(entry.path, '\.[^./]*$') AS suffix,
    coalesce(entry.additions, 0) AS additions, coalesce(entry.deletions, 0) AS deletions
FROM (
    SELECT
        repo_url, commit_hash, commit_date,
        unnest(files) AS entry, generate_subscripts(files, 1) AS entry_no
    FROM history
)
